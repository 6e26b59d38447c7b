"""DuckDB SQL for the parts of the model queries that do not depend on a fitted model."""

from glidepath.jobs.engineer_sql import FLIGHT_KEY_COLUMNS, seconds, snapshots_sql
from glidepath.queries.extracts_sql import WINDOWED_FIRST_TRACKED

_UNREPORTED_TICKS = f"""
SELECT {FLIGHT_KEY_COLUMNS}, unnest(generate_series(
    time_bucket(INTERVAL 30 SECONDS, greatest(time_first_tracked, start_time) + INTERVAL 29999999 MICROSECONDS),
    least(end_time, reported_at - INTERVAL 1 MICROSECOND),
    INTERVAL 30 SECONDS
)) AS ts
FROM ({WINDOWED_FIRST_TRACKED}) JOIN airports USING (airport_icao)
LEFT JOIN (
    SELECT gufi, min(ts) AS reported_at FROM flight_messages WHERE arrival_runway_actual_time IS NOT NULL GROUP BY gufi
) USING (gufi)
LEFT JOIN (
    SELECT DISTINCT ON (airport_icao, gufi) arrival_aerodrome_icao_name AS airport_icao, gufi, cancelled, sensitive_data
    FROM flight_summaries ORDER BY record_id
) USING (airport_icao, gufi)
WHERE cancelled IS NULL AND sensitive_data IS NOT TRUE
"""

INBOUND_INSTANTS = f"""
SELECT * EXCLUDE (window_start, arrival_stream_class_tbfm, arrival_meter_fix_tbfm),
    {seconds("ts", "arrival_runway_best_time")} AS estimate_seconds
FROM ({snapshots_sql(_UNREPORTED_TICKS)}) WHERE estimate_seconds BETWEEN -60 AND 36000
"""
