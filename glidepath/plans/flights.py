"""Build the flight table: one cross-checked row per landed flight.

Three sources report a landing: the flight summary, surveillance, and the position report nearest
to touchdown. Surveillance is the ground truth for training, and a flight is kept only if the other
two agree with it. Flight ids can be reused, so each source may report several landings for one id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.functions.draws import TRAIN, cutoff_split, random_split
from glidepath.functions.times import (
    add_seconds,
    operational_date,
    times_within_tolerance,
)
from glidepath.operators.asof import asof_join, count_in_band
from glidepath.operators.audits import compute_filter_attrition
from glidepath.operators.columns import (
    add_suffix,
    select_existing_columns,
    union_by_name,
)
from glidepath.operators.joins import lookup_join
from glidepath.operators.per_key import collapse_duplicates, first_per_key
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.settings import Parameters
from glidepath.spec import LANDING_TIME

SURVEILLANCE_SUFFIX = "_via_surveillance"
POSITION_SUFFIX = "_at_landing"
SUMMARY_TIME = "arrival_runway_actual_time"


def build_flight_table(
    summaries: DataFrame,
    landings: DataFrame,
    positions: DataFrame,
    first_tracked: DataFrame,
    scope: Scope,
    parameters: Parameters,
) -> DataFrame:
    """Join the four extracts, keeping each flight's earliest summary with a confirmed landing within tolerance."""
    keys = scope.flight_keys
    tolerance = parameters.max_landing_time_difference_seconds
    summaries, landings = (
        first_per_key(
            reports.filter(all_not_null("gufi")), [SUMMARY_TIME, *keys], ["record_id"]
        )
        for reports in (summaries, landings)
    )
    confirmed = _join_landing_positions(
        landings, positions, scope, parameters, "inner"
    ).filter("position_agrees")
    # A forward as-of join from the start of the tolerance band finds the earliest landing in the band
    # without joining every summary of a flight to every landing.
    matched = asof_join(
        summaries.withColumn("band_start", add_seconds(SUMMARY_TIME, -tolerance)),
        confirmed,
        keys,
        "band_start",
        LANDING_TIME,
        direction="forward",
        tolerance=2 * tolerance,
        tie_break="record_id" + SURVEILLANCE_SUFFIX,
        spread_by=["record_id"],
        crowded=False,
    )
    flights = first_per_key(
        matched.filter(all_not_null(LANDING_TIME)), keys, [SUMMARY_TIME, "record_id"]
    )
    flights = scope.attach(
        flights.join(first_tracked, keys, "left"), "tz_name", "test_set_start_time"
    )
    split = F.when(
        all_not_null("test_set_start_time"),
        cutoff_split(LANDING_TIME, "test_set_start_time"),
    )
    flights = flights.withColumn(
        "split", split.otherwise(day_split(LANDING_TIME, parameters))
    )
    spec = parameters.spec
    return select_existing_columns(
        flights,
        [
            *keys,
            *spec.names,
            "time_first_tracked",
            *spec.train_only,
            LANDING_TIME,
            "split",
        ],
    )


def day_split(time_col: str, parameters: Parameters) -> Column:
    """Randomly assign whole operational days to train or test, so a day's conditions cannot leak across splits."""
    day = operational_date(time_col, "tz_name", parameters.day_start_hour)
    return random_split(parameters.seed, parameters.test_share, AIRPORT, day)


def split_at_cutoff(
    df: DataFrame, scope: Scope, time_col: str = LANDING_TIME
) -> DataFrame:
    """Set ``split`` from the airport's cutoff, with no random fallback: without a cutoff, all rows are train."""
    with_cutoff = scope.attach(df, "test_set_start_time")
    return with_cutoff.withColumn(
        "split", cutoff_split(time_col, "test_set_start_time")
    ).drop("test_set_start_time")


def filter_before_cutoff(
    df: DataFrame, scope: Scope, time_col: str = LANDING_TIME
) -> DataFrame:
    """Return the rows that ``split_at_cutoff`` assigns to the training set."""
    return split_at_cutoff(df, scope, time_col).filter(f"split = '{TRAIN}'")


def get_first_landing_reports(extract: DataFrame, scope: Scope) -> DataFrame:
    """Return each flight's earliest landing from the summary or surveillance extract."""
    return first_per_key(
        extract.filter(all_not_null("gufi")),
        scope.flight_keys,
        [SUMMARY_TIME, "record_id"],
    )


def flight_attrition(
    summaries: DataFrame,
    landings: DataFrame,
    positions: DataFrame,
    scope: Scope,
    parameters: Parameters,
) -> DataFrame:
    """Count the summary-landing pairs removed by each filter in ``build_flight_table``."""
    keys = scope.flight_keys
    landings_with_positions = _join_landing_positions(
        landings, positions, scope, parameters, "left"
    )
    pair_counts = count_in_band(
        collapse_duplicates(summaries, "record_id").select(
            *keys, SUMMARY_TIME, "copies"
        ),
        landings_with_positions,
        keys,
        SUMMARY_TIME,
        LANDING_TIME,
        band_seconds=parameters.max_landing_time_difference_seconds,
        counts={"near": F.lit(True), "confirmed": F.expr("position_agrees")},
    )
    detections = landings.filter(all_not_null("gufi")).selectExpr(
        *keys, "1 AS detection"
    )
    aggregations = {
        "delivered": "sum(copies)",
        "distinct_summaries": "count(copies)",
        "joined": "count(copies) * greatest(count(detection), 1)",
        "detected": "count(copies) * count(detection)",
        "near": "sum(near)",
        "confirmed": "sum(confirmed)",
        "kept": "bigint(sum(confirmed) > 0)",
    }
    per_flight = union_by_name(pair_counts, detections).groupBy(*keys)
    per_flight = per_flight.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )
    steps = {
        "repeated_rows": ("delivered", "distinct_summaries"),
        "no_surveillance": ("joined", "detected"),
        "landing_time_difference": ("detected", "near"),
        "position_time_difference": ("near", "confirmed"),
        "repeated_flights": ("confirmed", "kept"),
    }
    return compute_filter_attrition(
        union_by_name(per_flight, scope.settings()), scope.keys, steps
    )


def _join_landing_positions(
    landings: DataFrame,
    positions: DataFrame,
    scope: Scope,
    parameters: Parameters,
    how: str,
) -> DataFrame:
    keys = scope.flight_keys
    detections = add_suffix(
        landings.filter(all_not_null("gufi")), SURVEILLANCE_SUFFIX, keys
    )
    joined = lookup_join(
        detections, add_suffix(positions, POSITION_SUFFIX, keys), keys, how
    )
    tolerance = parameters.max_position_time_difference_seconds
    within_tolerance = times_within_tolerance(
        LANDING_TIME, "position_timestamp" + POSITION_SUFFIX, tolerance
    )
    return joined.withColumn("position_agrees", within_tolerance)
