"""DuckDB SQL equivalents of the feature queries."""

from glidepath.jobs.engineer_sql import CLASS_LOOKUP, TRAINING_TABLE, seconds
from glidepath.queries.days_sql import FIRST_SUMMARIES, cutoff_split
from glidepath.queries.extracts_sql import FIRST_TRACKED, FLIGHT_SUMMARY, METERING_FEED
from glidepath.spec import LANDING_SPEC, LANDING_TIME


def _fill_unknown_sql(column: str) -> str:
    return f"if(regexp_full_match(coalesce({column}, ''), ' *'), 'UNKN', {column})"


def _category_index_sql(categories: str, value: str) -> str:
    return f"CAST(list_position({categories}, {value}) - 1 AS INTEGER)"


def _vocabulary_sql(column: str, time_column: str) -> str:
    """Return an aggregate expression for the sorted distinct categories before the test cutoff."""
    return f"list_sort(list(DISTINCT {_fill_unknown_sql(column)}) FILTER (({time_column} >= test_set_start_time) IS NOT TRUE))"


_TAKE_OFF_TIME = "coalesce(departure_runway_actual_time, time_first_tracked)"
_PUSH_BACK_TIME = f"coalesce(departure_stand_actual_time, {_TAKE_OFF_TIME})"
_PLANNED_PUSH_BACK = f"coalesce(departure_stand_initial_time, {_PUSH_BACK_TIME})"
_PLANNED_TAKE_OFF = f"coalesce(departure_runway_scheduled_time, {_TAKE_OFF_TIME})"
_PLANNED_LANDING = "coalesce(arrival_runway_scheduled_time, arrival_runway_best_time)"
_DURATIONS = {
    "seconds_to_arrival_runway_best_time": seconds("ts", "arrival_runway_best_time"),
    "seconds_since_departure_runway_actual_time": seconds(_TAKE_OFF_TIME, "ts"),
    "seconds_departure_stand_late": seconds(_PLANNED_PUSH_BACK, _PUSH_BACK_TIME),
    "seconds_departure_runway_late": seconds(_PLANNED_TAKE_OFF, _TAKE_OFF_TIME),
    "seconds_since_time_first_tracked": seconds("time_first_tracked", "ts"),
    "seconds_arrival_runway_late": seconds(
        _PLANNED_LANDING, "arrival_runway_best_time"
    ),
}
_DURATION_COLUMNS = ", ".join(f"{sql} AS {name}" for name, sql in _DURATIONS.items())
_AIRCRAFT_CLASSES = (
    f"(SELECT list_sort(list_distinct(list(category))) FROM ({CLASS_LOOKUP}))"
)

FILLED_DEPARTURE_TIMES = f"""
SELECT airport_icao, record_id, gufi, time_first_tracked, {_TAKE_OFF_TIME} AS departure_runway_actual_time,
    {_PUSH_BACK_TIME} AS departure_stand_actual_time, {_PLANNED_PUSH_BACK} AS departure_stand_initial_time,
    {_PLANNED_TAKE_OFF} AS departure_runway_scheduled_time
FROM ({FLIGHT_SUMMARY}) LEFT JOIN ({FIRST_TRACKED}) USING (airport_icao, gufi)
"""

IMPUTED_INPUTS = f"WITH training AS ({TRAINING_TABLE})" + "UNION ALL".join(f"""
    SELECT airport_icao, '{model_input.name}' AS input_name, count(*) AS row_count, count(*) FILTER (missing) AS imputed_rows,
        100 * imputed_rows / row_count AS percent_imputed, count(DISTINCT gufi) FILTER (missing) AS imputed_flights
    FROM (SELECT *, regexp_full_match(coalesce(CAST({model_input.name} AS VARCHAR), ''), ' *') AS missing FROM training)
    GROUP BY airport_icao
    """ for model_input in LANDING_SPEC.inputs if not model_input.core)

CARRIER_SLOTS = f"""
WITH inbound AS (SELECT * FROM flight_summaries JOIN airports ON arrival_aerodrome_icao_name = airport_icao),
learned AS (
    SELECT airport_icao, {_vocabulary_sql("major_carrier", "arrival_runway_actual_time")} AS carriers
    FROM inbound GROUP BY airport_icao
)
SELECT airport_icao, record_id, gufi, {_fill_unknown_sql("major_carrier")} AS category,
    {_category_index_sql("carriers", "category")} AS slot, CAST(coalesce(len(carriers), 0) AS INTEGER) AS width
FROM inbound JOIN learned USING (airport_icao)
"""

RUNWAY_SLOTS = f"""
SELECT airport_icao, record_id, gufi, ts, {_fill_unknown_sql("arrival_runway")} AS category,
    {_category_index_sql("known_runways", "category")} AS slot, CAST(len(known_runways) AS INTEGER) AS width
FROM ({METERING_FEED}) JOIN airports USING (airport_icao)
"""

AIRCRAFT_CLASS_SLOTS = f"""
SELECT record_id, gufi, aircraft_type, category, {_category_index_sql(_AIRCRAFT_CLASSES, "category")} AS slot,
    CAST(coalesce(len({_AIRCRAFT_CLASSES}), 0) AS INTEGER) AS width
FROM (SELECT record_id, gufi, {_fill_unknown_sql("aircraft_type")} AS aircraft_type FROM flight_summaries)
LEFT JOIN ({CLASS_LOOKUP}) USING (aircraft_type)
"""

DURATIONS = (
    f"SELECT airport_icao, gufi, ts, {_DURATION_COLUMNS} FROM ({TRAINING_TABLE})"
)

DURATION_PROFILE = f"WITH durations AS ({DURATIONS})" + "UNION ALL".join(f"""
    SELECT airport_icao, '{name}' AS feature, count(*) AS row_count, count(*) - count({name}) AS null_count,
        min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value
    FROM durations GROUP BY airport_icao
    """ for name in _DURATIONS)

_BINNED_INPUTS = {
    name: f"CAST(if({name} < 0, -1, 1) * length(bin(CAST(floor(abs({name}) / 60) AS BIGINT))) AS VARCHAR)"
    for name in _DURATIONS
} | {
    name: _fill_unknown_sql(name)
    for name in ("arrival_stream_class_tbfm", "arrival_meter_fix_tbfm", "major_carrier")
}
_INPUT_VALUES = " UNION ALL ".join(
    f"SELECT airport_icao, landing_date, split, '{name}' AS feature, coalesce({sql}, '') AS binned FROM inputs"
    for name, sql in _BINNED_INPUTS.items()
)

INPUT_DRIFT = f"""
WITH inputs AS MATERIALIZED (
    SELECT airport_icao, CAST({LANDING_TIME} AS DATE) AS landing_date, {cutoff_split(LANDING_TIME)} AS split,
        arrival_stream_class_tbfm, arrival_meter_fix_tbfm, major_carrier, {_DURATION_COLUMNS}
    FROM ({TRAINING_TABLE}) JOIN airports USING (airport_icao)
), binned_values AS MATERIALIZED ({_INPUT_VALUES}), daily AS (
    SELECT airport_icao, landing_date, feature, binned, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY airport_icao, landing_date, feature) AS day_share
    FROM binned_values GROUP BY airport_icao, landing_date, feature, binned
), known AS (
    SELECT airport_icao, feature, binned, count(*) / sum(count(*)) OVER (PARTITION BY airport_icao, feature) AS usual
    FROM binned_values WHERE split = 'train' GROUP BY airport_icao, feature, binned
)
SELECT airport_icao, landing_date, feature, CAST(sum(n) AS BIGINT) AS row_count,
    CAST(sum(if(usual IS NULL, n, 0)) AS BIGINT) AS unseen_rows,
    if(airport_icao IN (SELECT airport_icao FROM known),
        sum(greatest(day_share - coalesce(usual, 0), 0)), NULL) AS drift
FROM daily LEFT JOIN known USING (airport_icao, feature, binned) GROUP BY airport_icao, landing_date, feature
"""

FEATURE_TABLE = f"""
WITH inputs AS (SELECT * FROM ({TRAINING_TABLE}) JOIN airports USING (airport_icao)),
learned AS (
    SELECT airport_icao, {_vocabulary_sql("arrival_stream_class_tbfm", LANDING_TIME)} AS stream_classes,
        {_vocabulary_sql("arrival_meter_fix_tbfm", LANDING_TIME)} AS meter_fixes,
        {_vocabulary_sql("major_carrier", LANDING_TIME)} AS carriers
    FROM inputs GROUP BY airport_icao
)
SELECT airport_icao, gufi, ts, {_DURATION_COLUMNS},
    {_category_index_sql("stream_classes", _fill_unknown_sql("arrival_stream_class_tbfm"))} AS stream_class_slot,
    {_category_index_sql("meter_fixes", _fill_unknown_sql("arrival_meter_fix_tbfm"))} AS meter_fix_slot,
    {_category_index_sql("carriers", _fill_unknown_sql("major_carrier"))} AS carrier_slot,
    {_category_index_sql("known_runways", _fill_unknown_sql("arrival_runway_tbfm"))} AS metered_runway_slot,
    {_category_index_sql("known_runways", _fill_unknown_sql("predicted_arrival_runway"))} AS predicted_runway_slot,
    {_category_index_sql(_AIRCRAFT_CLASSES, "category")} AS aircraft_class_slot
FROM inputs i JOIN learned USING (airport_icao)
LEFT JOIN ({CLASS_LOOKUP}) c ON c.aircraft_type = {_fill_unknown_sql("i.aircraft_type")}
"""

RAMP_TAXI_MEANS = f"""
WITH flights AS (
    SELECT airport_icao, gufi, arrival_runway_actual, arrival_stand_actual,
        {seconds("arrival_movement_area_actual_time", "arrival_stand_actual_time")} AS ramp_taxi_seconds,
        if(arrival_runway_actual_time >= test_set_start_time, NULL, ramp_taxi_seconds) AS learned_from
    FROM ({FIRST_SUMMARIES}) JOIN airports USING (airport_icao)
)
SELECT * EXCLUDE (learned_from), coalesce(
    CASE WHEN arrival_runway_actual IS NOT NULL AND arrival_stand_actual IS NOT NULL
        THEN avg(learned_from) OVER (PARTITION BY airport_icao, arrival_runway_actual, arrival_stand_actual) END,
    avg(learned_from) OVER (PARTITION BY airport_icao)
) AS avg_ramp_taxi_time
FROM flights
"""
