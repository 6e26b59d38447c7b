"""DuckDB SQL for the final output tables of the streaming jobs, where they differ from an extract."""

from glidepath.queries.errors_sql import ESTIMATE_ERRORS
from glidepath.queries.extracts_sql import FLOW_ESTIMATES
from glidepath.queries.timelines_sql import ESTIMATE_TIMELINE

DISTINCT_FLOW_ESTIMATES = f"SELECT DISTINCT * FROM ({FLOW_ESTIMATES})"

CURRENT_ESTIMATES = f"""
SELECT * FROM ({ESTIMATE_TIMELINE}) QUALIFY ts = max(ts) OVER (PARTITION BY airport_icao, gufi)
"""

HOURLY_ERRORS = f"""
SELECT last_update_source, date_trunc('hour', ts) AS hour_start, count(*) AS num_samples,
    avg(signed_error) AS mean_error, avg(abs(signed_error)) AS mean_absolute_error
FROM ({ESTIMATE_ERRORS}) WHERE last_update_source IS NOT NULL GROUP BY ALL
"""
