"""DuckDB SQL equivalents of the time grids and as-of joins."""

from glidepath.jobs.engineer_sql import (
    SNAPSHOTS,
    WINDOWED_GRID,
    WINDOWED_TIMELINE,
    asof_features_sql,
    latest_per_timestamp,
    seconds,
)
from glidepath.queries.extracts_sql import (
    AIRPORT_CONFIGS,
    SURVEILLANCE_LANDINGS,
    TRACK_FEED,
)

_METERING_COLUMNS = """r.record_id AS record_id_tbfm, r.ts AS ts_tbfm, r.arrival_meter_fix AS arrival_meter_fix_tbfm,
    r.arrival_runway AS arrival_runway_tbfm, r.arrival_runway_sta AS arrival_runway_sta_tbfm,
    r.arrival_runway_eta AS arrival_runway_eta_tbfm, r.arrival_stream_class AS arrival_stream_class_tbfm"""


def _best_match_join_sql(
    columns: str, left: str, right: str, condition: str, order_by: str
) -> str:
    """Return SQL that left joins ``l`` to ``r`` and keeps each left row's first match by ``order_by``."""
    return f"""
    SELECT {columns}
    FROM (SELECT *, row_number() OVER () AS row_no FROM {left}) l LEFT JOIN {right} r ON {condition}
    QUALIFY row_number() OVER (PARTITION BY l.row_no ORDER BY {order_by}) = 1
    """


TIME_GRID = f"""
SELECT airport_icao, gufi, ts, (epoch_us(ts) - epoch_us(start)) // 30000000 AS step_no FROM ({WINDOWED_GRID})
"""

ESTIMATE_TIMELINE = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_TIMELINE})"

LATEST_METERING = _best_match_join_sql(
    f"l.record_id, l.gufi, l.ts, {_METERING_COLUMNS}",
    "flight_messages",
    "metering_messages",
    "r.gufi = l.gufi AND r.sync_message = false AND r.ts <= l.ts",
    "r.ts DESC, r.record_id DESC",
)

NEXT_METERING = _best_match_join_sql(
    f"l.record_id, l.gufi, l.ts, {_METERING_COLUMNS}",
    "track_messages",
    "metering_messages",
    "r.gufi = l.gufi AND r.sync_message = false AND r.ts > l.ts AND r.ts <= l.ts + INTERVAL 120 SECONDS",
    "r.ts, r.record_id",
)

NEAREST_TRACK = _best_match_join_sql(
    "l.record_id, l.gufi, l.ts, r.record_id AS record_id_track, r.ts AS ts_track, r.* EXCLUDE (record_id, gufi, ts)",
    "metering_messages",
    "track_messages",
    "r.gufi = l.gufi AND l.ts IS NOT NULL AND r.ts IS NOT NULL",
    "abs(epoch_us(r.ts) - epoch_us(l.ts)), r.ts, if(r.ts <= l.ts, -r.record_id, r.record_id)",
)

_OWN_LOOKAHEAD = seconds("l.ts", "l.arrival_runway_estimated_time")

FEATURES_BY_LOOKAHEAD = _best_match_join_sql(
    f"""l.record_id, l.gufi, l.ts, {_OWN_LOOKAHEAD} AS lookahead_arr_rwy, r.lookahead AS matched_lookahead,
    r.record_id AS record_id_arr_rwy, r.airport_configuration AS airport_configuration_arr_rwy,
    r.arrival_meter_fix AS arrival_meter_fix_arr_rwy""",
    "flight_messages",
    "runway_features",
    f"""r.gufi = l.gufi AND r.airport_icao = l.arrival_aerodrome_icao_name
    AND r.lookahead BETWEEN {_OWN_LOOKAHEAD} AND {_OWN_LOOKAHEAD} + 120""",
    "r.lookahead, r.record_id",
)

POSITIONS_ON_GRID = f"""
SELECT * EXCLUDE (step_no, record_id), {seconds("last_tfm_position_timestamp", "ts")} AS position_age_seconds
FROM ({TIME_GRID})
ASOF LEFT JOIN {latest_per_timestamp(TRACK_FEED, "airport_icao, gufi")} USING (airport_icao, gufi, ts)
"""

SNAPSHOTS_WITH_METERED_RUNWAY = f"""
SELECT * EXCLUDE (window_start), arrival_runway_tbfm AS predicted_arrival_runway FROM ({asof_features_sql(WINDOWED_GRID)})
"""

SNAPSHOT_COVERAGE = f"WITH snapshots AS ({SNAPSHOTS})" + "UNION ALL".join(
    f"""
    SELECT airport_icao, '{name}' AS column_name, count(*) AS row_count, count({name}) AS filled_rows,
        100 * count({name}) / count(*) AS percent_filled,
        count(DISTINCT gufi) FILTER ({name} IS NOT NULL) AS flights_reached
    FROM snapshots GROUP BY airport_icao
    """
    for name in (
        "arrival_runway_best_time",
        "arrival_stream_class_tbfm",
        "arrival_meter_fix_tbfm",
        "arrival_runway_tbfm",
        "predicted_arrival_runway",
    )
)

BULLETIN_AT_LANDING = _best_match_join_sql(
    """l.airport_icao, l.record_id, l.gufi, l.arrival_runway_actual_time, l.arrival_runway_actual,
    r.record_id AS bulletin_record_id, r.ts AS bulletin_ts, r.arrival_runways, r.departure_runways, r.weather_report""",
    f"({SURVEILLANCE_LANDINGS})",
    f"({AIRPORT_CONFIGS})",
    "r.airport_icao = l.airport_icao AND r.ts <= l.arrival_runway_actual_time",
    "r.ts DESC, r.record_id DESC",
)
