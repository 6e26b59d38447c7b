"""DuckDB SQL equivalents of the feature tables, using pairwise joins and a fully expanded time grid.

The ``train_sample`` flag is omitted because it relies on a Spark-specific hash.
"""

from glidepath.queries import extracts_sql
from glidepath.queries.days_sql import cutoff_split, day_split
from glidepath.spec import LABEL, LANDING_TIME

FLIGHT_KEY_COLUMNS = "airport_icao, window_start, gufi"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def nan_to_null(column: str) -> str:
    """Convert NaN to null via a string cast, as DuckDB may optimize away a direct check (Parquet statistics omit NaN)."""
    return f"CAST(nullif(CAST({column} AS VARCHAR), 'nan') AS DOUBLE)"


def latest_per_timestamp(feed: str, keys: str = FLIGHT_KEY_COLUMNS) -> str:
    """Deduplicate a feed to the latest record per key and timestamp, since ``ASOF`` joins break ties arbitrarily."""
    return f"""(
        SELECT * FROM ({feed}) WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys}, ts ORDER BY record_id DESC) = 1
    )"""


CLASS_LOOKUP = """
SELECT aircraft_type, first(category ORDER BY record_id DESC) AS category
FROM aircraft_classes WHERE aircraft_type IS NOT NULL GROUP BY aircraft_type
"""

WINDOWED_FLIGHT_TABLE = f"""
SELECT {FLIGHT_KEY_COLUMNS}, s.departure_runway_actual_time, s.departure_stand_actual_time, s.departure_stand_initial_time,
    s.departure_runway_scheduled_time, t.time_first_tracked, s.arrival_runway_scheduled_time,
    s.major_carrier, s.aircraft_type, l.arrival_runway_actual AS arrival_runway_actual_via_surveillance,
    COLUMNS('^(position_.*)') AS '\\1_at_landing',
    l.arrival_runway_actual_time AS {LANDING_TIME},
    CASE WHEN test_set_start_time IS NULL THEN {day_split("l.arrival_runway_actual_time")}
        ELSE {cutoff_split("l.arrival_runway_actual_time")} END AS split
FROM ({extracts_sql.WINDOWED_FLIGHT_SUMMARY}) s
JOIN ({extracts_sql.WINDOWED_SURVEILLANCE_LANDINGS}) l USING ({FLIGHT_KEY_COLUMNS})
JOIN ({extracts_sql.WINDOWED_LANDING_POSITION}) p USING ({FLIGHT_KEY_COLUMNS})
LEFT JOIN ({extracts_sql.WINDOWED_FIRST_TRACKED}) t USING ({FLIGHT_KEY_COLUMNS})
JOIN (SELECT DISTINCT airport_icao, tz_name, test_set_start_time FROM airports) USING (airport_icao)
WHERE abs({seconds("s.arrival_runway_actual_time", "l.arrival_runway_actual_time")}) <= 600
    AND abs({seconds("p.position_timestamp", "l.arrival_runway_actual_time")}) <= 600
QUALIFY row_number() OVER (
    PARTITION BY {FLIGHT_KEY_COLUMNS}
    ORDER BY s.arrival_runway_actual_time, s.record_id, l.arrival_runway_actual_time, l.record_id
) = 1
"""

WINDOWED_GRID = f"""
SELECT {FLIGHT_KEY_COLUMNS}, start, unnest(generate_series(start, {LANDING_TIME} + INTERVAL 30 SECONDS, INTERVAL 30 SECONDS)) AS ts
FROM (SELECT *, coalesce(departure_runway_actual_time, time_first_tracked) AS start FROM ({WINDOWED_FLIGHT_TABLE}))
"""

WINDOWED_TIMELINE = f"""
WITH updates AS (
    SELECT * FROM ({extracts_sql.WINDOWED_FLOW_ESTIMATES})
    UNION ALL BY NAME
    SELECT * FROM ({extracts_sql.WINDOWED_METERING_FEED})
)
SELECT {FLIGHT_KEY_COLUMNS}, ts, f.tfms_eta, s.arrival_runway_sta, e.arrival_runway_eta,
    CASE WHEN ts >= time_first_tracked THEN coalesce(s.arrival_runway_sta, e.arrival_runway_eta, f.tfms_eta)
        ELSE coalesce(f.tfms_eta, s.arrival_runway_sta, e.arrival_runway_eta) END AS arrival_runway_best_time
FROM (SELECT DISTINCT {FLIGHT_KEY_COLUMNS}, ts FROM updates WHERE gufi IS NOT NULL)
ASOF LEFT JOIN {latest_per_timestamp("FROM updates WHERE tfms_eta IS NOT NULL")} f USING ({FLIGHT_KEY_COLUMNS}, ts)
ASOF LEFT JOIN {latest_per_timestamp("FROM updates WHERE arrival_runway_sta IS NOT NULL")} s USING ({FLIGHT_KEY_COLUMNS}, ts)
ASOF LEFT JOIN {latest_per_timestamp("FROM updates WHERE arrival_runway_eta IS NOT NULL")} e USING ({FLIGHT_KEY_COLUMNS}, ts)
LEFT JOIN ({extracts_sql.WINDOWED_FIRST_TRACKED}) USING ({FLIGHT_KEY_COLUMNS})
"""

SCORED_RUNWAY_FEATURES = """
SELECT f.record_id, f.airport_icao, f.gufi, f.lookahead, r.runway AS predicted_arrival_runway
FROM runway_features f
LEFT JOIN main.airports a ON a.airport_icao = f.airport_icao
LEFT JOIN runway_model r ON r.model_uri = a.arr_rwy_model_uri
    AND r.airport_configuration = f.airport_configuration AND r.arrival_meter_fix = f.arrival_meter_fix
"""


def asof_features_sql(grid_sql: str) -> str:
    return f"""
    SELECT {FLIGHT_KEY_COLUMNS}, ts, t.arrival_runway_best_time, m.arrival_stream_class AS arrival_stream_class_tbfm,
        m.arrival_meter_fix AS arrival_meter_fix_tbfm, m.arrival_runway AS arrival_runway_tbfm
    FROM ({grid_sql})
    ASOF LEFT JOIN {latest_per_timestamp(extracts_sql.WINDOWED_METERING_FEED)} m USING ({FLIGHT_KEY_COLUMNS}, ts)
    ASOF LEFT JOIN ({WINDOWED_TIMELINE}) t USING ({FLIGHT_KEY_COLUMNS}, ts)
    """


def snapshots_sql(grid_sql: str) -> str:
    lookahead = seconds("k.ts", "k.arrival_runway_best_time")
    return f"""
    SELECT k.*, f.predicted_arrival_runway
    FROM ({asof_features_sql(grid_sql)}) k
    LEFT JOIN ({SCORED_RUNWAY_FEATURES}) f ON f.airport_icao = k.airport_icao AND f.gufi = k.gufi
        AND f.lookahead BETWEEN {lookahead} AND {lookahead} + 120
    QUALIFY row_number() OVER (
        PARTITION BY k.airport_icao, k.window_start, k.gufi, k.ts ORDER BY f.lookahead, f.record_id
    ) = 1
    """


WINDOWED_SNAPSHOTS = snapshots_sql(WINDOWED_GRID)

WINDOWED_TRAINING_TABLE = f"""
SELECT * EXCLUDE (split), {seconds("ts", LANDING_TIME)} AS {LABEL}, split
FROM ({WINDOWED_SNAPSHOTS}) JOIN ({WINDOWED_FLIGHT_TABLE}) USING ({FLIGHT_KEY_COLUMNS})
WHERE ts >= time_first_tracked
"""

FLIGHT_TABLE = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_FLIGHT_TABLE})"
SNAPSHOTS = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_SNAPSHOTS})"
TRAINING_TABLE = f"SELECT * EXCLUDE (window_start) FROM ({WINDOWED_TRAINING_TABLE})"

TRAINING_TABLE_WITH_LINEAGE = f"""
SELECT t.*, a.arr_rwy_model_uri, c.category AS aircraft_class
FROM ({TRAINING_TABLE}) t JOIN airports a USING (airport_icao) LEFT JOIN ({CLASS_LOOKUP}) c USING (aircraft_type)
"""

MERGED_BATCHES = f"""
WITH airports AS ({extracts_sql.BATCHES}),
merged AS (
    SELECT * EXCLUDE (window_start), window_start AS batch_start FROM ({WINDOWED_TRAINING_TABLE})
    QUALIFY window_start = max(window_start) OVER (PARTITION BY airport_icao, gufi, ts)
)
SELECT m.* FROM merged m JOIN main.airports a ON a.airport_icao = m.airport_icao WHERE m.{LANDING_TIME} <= a.end_time
"""
