"""DuckDB SQL for the expected results of the incremental jobs."""

from glidepath.queries.days_sql import operational_date
from glidepath.queries.extracts_sql import FLOW_ESTIMATES

_FIRST_BATCH_END = "(start_time + to_days(batch_days))"

LOADED_VERSIONS = f"""
SELECT 'named' AS loaded_as, 1 AS version_no, e.*
FROM ({FLOW_ESTIMATES}) e JOIN airports a ON a.airport_icao = e.airport_icao
WHERE e.ts < {_FIRST_BATCH_END}
UNION ALL
SELECT 'latest', 2, * FROM ({FLOW_ESTIMATES})
"""

BACKFILLED_DAYS = f"""
SELECT airport_icao, {operational_date("ts")} AS operational_date,
    CASE WHEN {operational_date("ts")} < {operational_date(_FIRST_BATCH_END)} THEN 1 ELSE 2 END AS run_no,
    count(*) AS row_count, count(DISTINCT gufi) AS flight_count
FROM ({FLOW_ESTIMATES}) JOIN airports USING (airport_icao)
GROUP BY ALL
"""
