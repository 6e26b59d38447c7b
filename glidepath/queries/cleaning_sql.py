"""The cleaning queries in DuckDB SQL."""

from glidepath.jobs.engineer_sql import TRAINING_TABLE, nan_to_null, seconds
from glidepath.queries.extracts_sql import (
    FLIGHT_SUMMARY,
    LANDING_POSITION,
    SURVEILLANCE_LANDINGS,
)
from glidepath.sources.schemas import (
    FACT_TABLES,
    MESSAGE_FEEDS,
    SOURCE_SCHEMAS,
    parse_column_types,
)
from glidepath.spec import LABEL


def _table_profile_sql(table: str) -> str:
    columns = parse_column_types(SOURCE_SCHEMAS[table])
    non_null_count = " + ".join(f"count({name})" for name in columns)
    string_columns = ", ".join(
        name for name, dtype in columns.items() if dtype == "string"
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)} AS column_count,
        count(*) * {len(columns)} - ({non_null_count}) AS null_cells,
        CAST(coalesce(sum(strlen(concat({string_columns}))), 0) AS BIGINT) AS text_bytes
    FROM {table}
    """


TABLE_PROFILES = "UNION ALL".join(map(_table_profile_sql, FACT_TABLES))

EXACT_DAILY_FLIGHT_COUNTS = "UNION ALL".join(f"""
    SELECT '{feed}' AS feed, CAST(ts AS DATE) AS message_date, count(*) AS message_count,
        count(DISTINCT gufi) AS flights
    FROM {feed} WHERE ts IS NOT NULL GROUP BY ALL
    """ for feed in MESSAGE_FEEDS)

NUMBERED_MESSAGES = """
SELECT gufi, row_number() OVER (PARTITION BY gufi ORDER BY ts NULLS LAST, record_id) AS message_no,
    record_id, ts, last_update_source, arrival_runway_estimated_time
FROM flight_messages WHERE gufi IS NOT NULL
"""

DISTINCT_SUMMARIES = """
SELECT min(s.record_id) AS record_id, s.* EXCLUDE (record_id), count(*) AS copies FROM flight_summaries s GROUP BY ALL
"""

SUMMARIES_BY_POLICY = "UNION ALL".join(
    f"""
    SELECT '{policy}' AS keep_policy, gufi, record_id, arrival_aerodrome_icao_name, aircraft_type, major_carrier,
        arrival_runway_actual_time
    FROM flight_summaries WHERE gufi IS NOT NULL QUALIFY {window_expr} = 1
    """
    for policy, window_expr in (
        ("first", "row_number() OVER (PARTITION BY gufi ORDER BY record_id)"),
        ("last", "row_number() OVER (PARTITION BY gufi ORDER BY record_id DESC)"),
        ("unrepeated", "count(*) OVER (PARTITION BY gufi)"),
    )
)

_MEASUREMENTS = nan_to_null(
    "COLUMNS('^(.*_(altitude|heading|latitude|longitude|speed))$')"
)

TRACK_MINIMA = f"""
SELECT gufi, min(ts) AS ts, min(last_tfm_position_timestamp) AS last_tfm_position_timestamp,
    min({_MEASUREMENTS}) AS '\\1'
FROM track_messages WHERE gufi IS NOT NULL GROUP BY gufi
"""


def _first_gate_time_sql(direction: str) -> str:
    return f"""(
        SELECT gufi, ts AS {direction}_stand_scheduled_time_timestamp,
            {direction}_stand_airline_time AS {direction}_stand_scheduled_time
        FROM flight_messages WHERE gufi IS NOT NULL AND ts IS NOT NULL AND {direction}_stand_airline_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY gufi ORDER BY ts, record_id) = 1
    )"""


FIRST_GATE_TIMES = f"""
SELECT * FROM {_first_gate_time_sql("departure")} RIGHT JOIN {_first_gate_time_sql("arrival")} USING (gufi)
"""

SUMMARIES_WITH_LANDINGS = f"""
SELECT s.gufi, s.record_id AS record_id_mfs, s.arrival_aerodrome_icao_name,
    s.arrival_runway_actual AS arrival_runway_actual_mfs,
    s.arrival_runway_actual_time AS arrival_runway_actual_time_mfs,
    l.record_id AS record_id_via_surveillance, l.arrival_runway_actual AS arrival_runway_actual_via_surveillance,
    l.arrival_runway_actual_time AS arrival_runway_actual_time_via_surveillance,
    l.distance_from_runway, l.points_on_runway,
    {seconds("l.arrival_runway_actual_time", "s.arrival_runway_actual_time")} AS difference_seconds,
    coalesce(abs(difference_seconds) <= 600, false) AS times_agree
FROM flight_summaries s LEFT JOIN runway_landings l ON l.gufi = s.gufi
"""

FLIGHT_ATTRITION = f"""
WITH delivered AS ({FLIGHT_SUMMARY}),
collapsed AS (SELECT DISTINCT * EXCLUDE (record_id) FROM delivered),
joined AS (
    SELECT airport_icao, gufi, s.arrival_runway_actual_time AS reported, l.arrival_runway_actual_time AS seen
    FROM collapsed s LEFT JOIN ({SURVEILLANCE_LANDINGS}) l USING (airport_icao, gufi)
),
detected AS (SELECT * FROM joined WHERE seen IS NOT NULL),
near AS (SELECT * FROM detected WHERE abs({seconds("reported", "seen")}) <= 600),
confirmed AS (
    SELECT airport_icao, gufi FROM near JOIN ({LANDING_POSITION}) USING (airport_icao, gufi)
    WHERE abs({seconds("position_timestamp", "seen")}) <= 600
),
kept AS (SELECT DISTINCT * FROM confirmed)
""" + "UNION ALL".join(
    f"""
    SELECT airport_icao, {step_no} AS step_no, '{step_name}' AS step_name, coalesce(entered, 0) AS rows_before,
        rows_before - coalesce(stayed, 0) AS rows_removed,
        100 * rows_removed / nullif(rows_before, 0) AS percent_removed
    FROM airports
    LEFT JOIN (SELECT airport_icao, count(*) AS entered FROM {input_cte} GROUP BY ALL) USING (airport_icao)
    LEFT JOIN (SELECT airport_icao, count(*) AS stayed FROM {output_cte} GROUP BY ALL) USING (airport_icao)
    """
    for step_no, step_name, input_cte, output_cte in (
        (1, "repeated_rows", "delivered", "collapsed"),
        (2, "no_surveillance", "joined", "detected"),
        (3, "landing_time_difference", "detected", "near"),
        (4, "position_time_difference", "near", "confirmed"),
        (5, "repeated_flights", "confirmed", "kept"),
    )
)

ROWS_WITH_CORE_INPUTS = f"""
SELECT airport_icao, gufi, ts, arrival_runway_best_time, time_first_tracked, {LABEL}
FROM ({TRAINING_TABLE})
WHERE ts IS NOT NULL AND arrival_runway_best_time IS NOT NULL AND time_first_tracked IS NOT NULL
"""

TRACK_VALIDITY = """
SELECT record_id, gufi, ts, failed_fields = '' AS is_valid, failed_fields
FROM (
    SELECT *, concat_ws(
        ',',
        if(last_tfm_position_timestamp IS NOT NULL, NULL, 'timestamp'),
        if(last_tfm_position_altitude BETWEEN 0 AND 60000, NULL, 'altitude'),
        if(last_tfm_position_heading BETWEEN 0 AND 360, NULL, 'heading'),
        if(last_tfm_position_latitude BETWEEN 0 AND 90, NULL, 'latitude'),
        if(last_tfm_position_longitude BETWEEN -180 AND 180, NULL, 'longitude'),
        if(last_tfm_position_speed BETWEEN 0 AND 1000, NULL, 'speed')
    ) AS failed_fields
    FROM track_messages
)
"""

NORMALISED_POSITIONS = f"""
SELECT record_id, if(regexp_full_match(gufi, ' *'), NULL, gufi) AS gufi, ts,
    if(regexp_full_match(last_update_source, ' *'), NULL, last_update_source) AS last_update_source,
    position_timestamp,
    {_MEASUREMENTS} AS '\\1'
FROM position_reports
"""
