"""The error reports in DuckDB SQL."""

from glidepath.jobs.engineer_sql import TRAINING_TABLE, seconds
from glidepath.queries.days_sql import cutoff_split
from glidepath.spec import LABEL, LANDING_TIME

_ERROR = "(actual_seconds - predicted_seconds)"
_PERCENTAGE_ERROR = f"100 * abs({_ERROR}) / nullif(abs(actual_seconds), 0)"
_PERCENT_WITHIN_COLUMNS = ", ".join(
    f"100 * avg(CAST(round(abs({_ERROR}), 6) <= {n} AS INTEGER)) AS percent_within_{n}"
    for n in (10, 30, 60)
)
_METRICS = f"""count(*) AS row_count, count(predicted_seconds) AS predicted_rows,
    avg(abs({_ERROR})) AS mean_absolute_error, median(abs({_ERROR})) AS median_absolute_error,
    avg(pow({_ERROR}, 2)) AS mean_squared_error, sqrt(avg(pow({_ERROR}, 2))) AS rmse,
    avg({_PERCENTAGE_ERROR}) AS mean_absolute_percentage_error, median({_PERCENTAGE_ERROR}) AS median_absolute_percentage_error,
    100 * count(predicted_seconds) / count(*) AS percent_valid_predictions, {_PERCENT_WITHIN_COLUMNS}"""
_ERROR_DISTRIBUTION_COLUMNS = f"""bin_lower, bin_lower + 300 AS bin_middle, bin_lower + 600 AS bin_upper, count(*) AS num_samples,
    median(abs({_ERROR})) AS median_absolute_error,
    {", ".join(f"quantile_cont({_ERROR}, 0.{q}) AS q{q}" for q in ("05", "25", "50", "75", "95"))}"""


def _bin_lower_sql(column: str) -> str:
    return f"CAST(floor({column} / 600) * 600 AS BIGINT) AS bin_lower"


def _time_to_landing_sql(messages_sql: str) -> str:
    return f"""
    SELECT *, {seconds("ts", "landing")} AS actual_seconds, {seconds("ts", "estimate")} AS predicted_seconds
    FROM ({messages_sql})
    JOIN (SELECT gufi, min(arrival_runway_actual_time) AS landing FROM runway_landings GROUP BY gufi) USING (gufi)
    WHERE actual_seconds BETWEEN -60 AND 36000
    """


_ESTIMATE = seconds("ts", "arrival_runway_best_time")
_VALIDATION_RULES = {
    "missing_core": "ts IS NULL OR arrival_runway_best_time IS NULL OR time_first_tracked IS NULL",
    "unknown_metered_runway": "NOT list_contains(known_runways, arrival_runway_tbfm)",
    "unknown_predicted_runway": "NOT list_contains(known_runways, predicted_arrival_runway)",
    "label_out_of_range": f"{LABEL} NOT BETWEEN -60 AND 36000",
    "estimate_out_of_range": f"{_ESTIMATE} NOT BETWEEN -60 AND 36000",
}
_TRAINING_ROWS = f"SELECT * FROM ({TRAINING_TABLE}) JOIN airports USING (airport_icao)"

BASELINE_PREDICTIONS = f"""
SELECT airport_icao, gufi, ts, {cutoff_split(LANDING_TIME)} AS split, {LABEL} AS actual_seconds,
    CASE WHEN {_VALIDATION_RULES["missing_core"]} THEN 'missing_core'
        WHEN {_VALIDATION_RULES["unknown_metered_runway"]} OR {_VALIDATION_RULES["unknown_predicted_runway"]} THEN 'unknown_runway'
        WHEN {_VALIDATION_RULES["estimate_out_of_range"]} THEN 'out_of_range' END AS refusal,
    if(refusal IS NULL, {_ESTIMATE}, NULL) AS predicted_seconds,
    if(refusal IS NULL, arrival_runway_best_time, NULL) AS predicted_landing_time
FROM ({_TRAINING_ROWS})
"""

BROKEN_RULES = f"WITH training AS ({_TRAINING_ROWS})" + "UNION ALL".join(f"""
    SELECT airport_icao, '{name}' AS rule_name, count(*) AS row_count, count(*) FILTER ({violation}) AS failing_rows,
        count(DISTINCT gufi) FILTER ({violation}) AS failing_flights
    FROM training GROUP BY airport_icao
    """ for name, violation in _VALIDATION_RULES.items())

_IS_USABLE = " AND ".join(
    f"({violation}) IS NOT TRUE"
    for name, violation in _VALIDATION_RULES.items()
    if name != "estimate_out_of_range"
)

SPLIT_COUNTS = f"""
SELECT airport_icao, split, count(*) AS row_count, count(DISTINCT gufi) AS flight_count,
    count(*) FILTER ({_IS_USABLE}) AS usable_rows, count(DISTINCT gufi) FILTER ({_IS_USABLE}) AS usable_flights
FROM ({_TRAINING_ROWS}) GROUP BY ALL
"""

BASELINE_METRICS = (
    f"SELECT airport_icao, split, {_METRICS} FROM ({BASELINE_PREDICTIONS}) GROUP BY ALL"
)

BASELINE_ERROR_BY_LOOKAHEAD = f"""
WITH predicted AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE predicted_seconds IS NOT NULL)
SELECT airport_icao, split, axis, {_ERROR_DISTRIBUTION_COLUMNS}
FROM (
    SELECT *, 'actual' AS axis, {_bin_lower_sql("actual_seconds")} FROM predicted
    UNION ALL
    SELECT *, 'predicted' AS axis, {_bin_lower_sql("predicted_seconds")} FROM predicted
)
GROUP BY ALL
"""

_FEED_ESTIMATES = """
SELECT last_update_source AS model, gufi, ts, arrival_runway_estimated_time AS estimate
FROM flight_messages WHERE last_update_source IN ('TFM', 'TMA', 'AIRLINE')
UNION ALL SELECT 'metering_sta', gufi, ts, arrival_runway_sta FROM metering_messages WHERE sync_message = false
UNION ALL SELECT 'metering_eta', gufi, ts, arrival_runway_eta FROM metering_messages WHERE sync_message = false
"""

FEED_METRICS = f"SELECT model, {_METRICS} FROM ({_time_to_landing_sql(_FEED_ESTIMATES)}) GROUP BY model"

_MESSAGE_ESTIMATES = """
SELECT last_update_source, gufi, ts, arrival_runway_estimated_time AS estimate
FROM flight_messages WHERE estimate IS NOT NULL
"""

ESTIMATE_ERRORS = f"""
SELECT *, {_bin_lower_sql("actual_seconds")}, {_ERROR} AS signed_error FROM ({_time_to_landing_sql(_MESSAGE_ESTIMATES)})
"""

FEED_ERROR_BY_LOOKAHEAD = (
    f"SELECT {_ERROR_DISTRIBUTION_COLUMNS} FROM ({ESTIMATE_ERRORS}) GROUP BY ALL"
)

WITHIN_BY_LOOKAHEAD = f"""
SELECT last_update_source, bin_lower, count(*) AS num_samples, {_PERCENT_WITHIN_COLUMNS}
FROM ({ESTIMATE_ERRORS}) WHERE last_update_source IS NOT NULL GROUP BY ALL
"""

MINUTE_DENSITY = f"""
SELECT CAST(floor(actual_seconds / 60) AS BIGINT) AS actual_minute,
    CAST(floor(predicted_seconds / 60) AS BIGINT) AS predicted_minute, count(*) AS num_samples
FROM ({ESTIMATE_ERRORS}) GROUP BY ALL
"""
