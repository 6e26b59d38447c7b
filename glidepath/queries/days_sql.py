"""The operational day and train/test split queries in DuckDB SQL."""

from glidepath.queries.extracts_sql import FLIGHT_SUMMARY


def local_time(time_col: str) -> str:
    return f"timezone(tz_name, timezone('UTC', {time_col}))"


def operational_date(time_col: str) -> str:
    return f"(CAST({local_time(time_col)} AS DATE) - CAST(hour({local_time(time_col)}) < 4 AS INTEGER))"


def cutoff_split(time_col: str) -> str:
    return f"CASE WHEN {time_col} >= test_set_start_time THEN 'test' ELSE 'train' END"


def day_split(time_col: str) -> str:
    digest = (
        f"md5('split|1234|' || airport_icao || '|' || {operational_date(time_col)})"
    )
    return f"CASE WHEN CAST('0x' || left({digest}, 8) AS BIGINT) / pow(2, 32) < 0.3 THEN 'test' ELSE 'train' END"


_LANDING_TIME = "arrival_runway_actual_time"
_LANDING_COLUMNS = f"airport_icao, record_id, gufi, {_LANDING_TIME}"
_LANDINGS_WITH_AIRPORTS = (
    "runway_landings JOIN airports ON arrival_aerodrome_iata_name = airport_iata"
)

LANDING_DATES = f"""
SELECT {_LANDING_COLUMNS}, {local_time(_LANDING_TIME)} AS local_time, {operational_date(_LANDING_TIME)} AS operational_date
FROM {_LANDINGS_WITH_AIRPORTS}
"""

RANDOM_DAY_SPLIT = f"""
SELECT {_LANDING_COLUMNS}, {operational_date(_LANDING_TIME)} AS operational_date, {day_split(_LANDING_TIME)} AS split
FROM {_LANDINGS_WITH_AIRPORTS}
WHERE {_LANDING_TIME} IS NOT NULL
"""

CUTOFF_SPLIT = f"SELECT {_LANDING_COLUMNS}, {cutoff_split(_LANDING_TIME)} AS split FROM {_LANDINGS_WITH_AIRPORTS}"

FIRST_SUMMARIES = f"""
SELECT * FROM ({FLIGHT_SUMMARY})
WHERE gufi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport_icao, gufi ORDER BY {_LANDING_TIME}, record_id) = 1
"""

DAILY_DELAYS = "UNION ALL".join(f"""
    SELECT airport_icao, {operational_date(_LANDING_TIME)} AS operational_date, '{kind}' AS delay_kind,
        count(*) AS flight_count, avg(actual_departure_runway_{kind}) AS mean_seconds,
        median(actual_departure_runway_{kind}) AS median_seconds
    FROM ({FIRST_SUMMARIES}) JOIN airports USING (airport_icao)
    WHERE actual_departure_runway_{kind} IS NOT NULL
    GROUP BY ALL
    """ for kind in ("delay_vs_schedule", "edct_compliance", "apreq_compliance"))
