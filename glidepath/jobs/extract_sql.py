"""DuckDB SQL equivalents of the extract job results."""

from glidepath.queries import extracts_sql

_DATASETS = {
    "metering_feed": extracts_sql.WINDOWED_METERING_FEED,
    "track_feed": extracts_sql.WINDOWED_TRACK_FEED,
    "flow_estimates": extracts_sql.WINDOWED_FLOW_ESTIMATES,
    "flight_summary": extracts_sql.WINDOWED_FLIGHT_SUMMARY,
    "first_tracked": extracts_sql.WINDOWED_FIRST_TRACKED,
    "surveillance_landings": extracts_sql.WINDOWED_SURVEILLANCE_LANDINGS,
    "landing_position": extracts_sql.WINDOWED_LANDING_POSITION,
}

INVENTORY = "UNION ALL".join(f"""
    SELECT a.airport_icao, '{name}' AS dataset, a.start_time, a.end_time,
        count(e.airport_icao) AS row_count, count(DISTINCT e.gufi) AS flight_count
    FROM airports a LEFT JOIN ({sql}) e ON e.airport_icao = a.airport_icao AND e.window_start = a.start_time
    GROUP BY ALL
    """ for name, sql in _DATASETS.items())

BATCH_INVENTORY = f"""
WITH airports AS ({extracts_sql.BATCHES})
SELECT airport_icao, start_time AS batch_start, dataset, end_time AS batch_end, row_count, flight_count
FROM ({INVENTORY})
"""

ALL_FLIGHT_MESSAGES = "SELECT * FROM flight_messages"
