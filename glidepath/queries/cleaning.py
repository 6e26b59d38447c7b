"""Data quality and cleaning queries: profiling, deduplication, null handling and filter attrition."""

from __future__ import annotations

from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.functions.times import seconds_between, times_within_tolerance
from glidepath.jobs.outputs import log_report
from glidepath.operators.audits import compute_filter_attrition, table_profile
from glidepath.operators.columns import (
    normalise_missing,
    select_existing_columns,
    union_by_name,
)
from glidepath.operators.joins import left_join_with_suffixes
from glidepath.operators.ordered import number_in_time_order
from glidepath.operators.per_key import (
    KeepPolicy,
    collapse_duplicates,
    column_minima,
    deduplicate_by_key,
)
from glidepath.plans.extracts import DESTINATION, get_earliest_gate_times
from glidepath.plans.flights import SURVEILLANCE_SUFFIX
from glidepath.plans.guards import has_core_inputs, with_failed_fields
from glidepath.plans.run import Run
from glidepath.settings import DEFAULTS
from glidepath.sources.schemas import FACT_TABLES, MESSAGE_FEEDS
from glidepath.sources.scratch import materialize
from glidepath.sources.tables import Sources
from glidepath.spec import LABEL, LANDING_TIME, TRACK_SPEC, InputSpec

# HyperLogLog sketches with 2**15 registers estimate distinct flights with a standard error of about 0.6%.
SKETCH_BITS = 15


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count, null count and text size of each fact table."""
    sources = Sources(spark, data_dir)
    profiles = {name: table_profile(sources.table(name)) for name in FACT_TABLES}
    return union_by_name(
        *(
            profile.selectExpr(f"'{name}' AS table_name", "*")
            for name, profile in profiles.items()
        )
    )


def approx_daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and estimate distinct flights per feed and UTC day, to spot outages before a long run."""
    sources = Sources(spark, data_dir)
    feeds = (
        sources.table(name)
        .filter(all_not_null("ts"))
        .selectExpr(f"'{name}' AS feed", "date(ts) AS message_date", "gufi")
        for name in MESSAGE_FEEDS
    )
    # Use mergeable HLL sketches to avoid shuffling flight IDs.
    approx_flights = F.hll_sketch_estimate(F.hll_sketch_agg("gufi", SKETCH_BITS))
    daily_groups = union_by_name(*feeds).groupBy("feed", "message_date")
    return daily_groups.agg(
        F.expr("count(*) AS message_count"), approx_flights.alias("approx_flights")
    )


def sort_messages_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each flight's messages by timestamp across the full feed, with null timestamps last."""
    message_columns = [
        "record_id",
        "ts",
        "last_update_source",
        "arrival_runway_estimated_time",
    ]
    messages = (
        Sources(spark, data_dir)
        .table("flight_messages")
        .filter(all_not_null("gufi"))
        .select("gufi", *message_columns)
    )
    numbered_df = number_in_time_order(
        messages, ["gufi"], "ts", "record_id", "message_no"
    )
    return numbered_df.select("gufi", "message_no", *message_columns)


def drop_repeated_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flight summaries and count how many times each was delivered."""
    return collapse_duplicates(
        Sources(spark, data_dir).table("flight_summaries"), "record_id"
    )


def one_summary_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate summaries by flight ID under each keep policy and union the results."""
    columns = [
        "gufi",
        "record_id",
        DESTINATION,
        "aircraft_type",
        "major_carrier",
        "arrival_runway_actual_time",
    ]
    summaries = (
        Sources(spark, data_dir)
        .table("flight_summaries")
        .filter(all_not_null("gufi"))
        .select(*columns)
    )
    deduplicated_dfs = (
        deduplicate_by_key(summaries, ["gufi"], "record_id", policy).selectExpr(
            f"'{policy}' AS keep_policy", "*"
        )
        for policy in get_args(KeepPolicy)
    )
    return union_by_name(*deduplicated_dfs)


def column_minima_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum of each track column per flight."""
    tracks = Sources(spark, data_dir).table("track_messages")
    return column_minima(
        tracks.filter(all_not_null("gufi")).drop("record_id"), ["gufi"]
    )


def first_valid_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reported gate times for each flight that has an arrival gate time."""
    schedules = get_earliest_gate_times(
        Sources(spark, data_dir).table("flight_messages"), ["gufi"]
    )
    return schedules.filter(all_not_null("arrival_stand_scheduled_time"))


def join_summaries_to_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join summaries to surveillance landings on flight ID and flag landing times within tolerance."""
    sources = Sources(spark, data_dir)
    common_columns = [
        "gufi",
        "record_id",
        "arrival_runway_actual",
        "arrival_runway_actual_time",
    ]
    summaries = sources.table("flight_summaries").select(
        *common_columns[:2], DESTINATION, *common_columns[2:]
    )
    landings = sources.table("runway_landings").select(
        *common_columns, "distance_from_runway", "points_on_runway"
    )
    time_columns = (LANDING_TIME, "arrival_runway_actual_time_mfs")
    return left_join_with_suffixes(
        summaries, landings, ["gufi"], ("_mfs", SURVEILLANCE_SUFFIX)
    ).withColumns(
        {
            "difference_seconds": seconds_between(*time_columns),
            "times_agree": times_within_tolerance(
                *time_columns, DEFAULTS.max_landing_time_difference_seconds
            ),
        }
    )


def flight_filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step when building the flight table."""
    return Run.open(spark, data_dir).flight_attrition()


def drop_missing_core_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training rows that are missing any of the spec's core inputs, and log the attrition."""
    run = Run.open(spark, data_dir)
    spec, keys = run.parameters.spec, run.scope.keys
    columns = [*run.scope.flight_keys, *spec.core_names, LABEL]
    training_df = materialize(
        select_existing_columns(run.training_table(), columns), "core-inputs"
    )
    is_complete = has_core_inputs(training_df, spec)
    indicators_df = training_df.select(
        *keys, F.lit(1).alias("row"), is_complete.cast("int").alias("complete")
    )
    log_report(
        "core inputs",
        compute_filter_attrition(
            indicators_df, keys, {"missing_core": ("row", "complete")}
        ),
    )
    return training_df.filter(is_complete)


def validate_track_ranges(
    spark: SparkSession, data_dir: str, spec: InputSpec = TRACK_SPEC
) -> DataFrame:
    """Check that each track update's required fields are present and in range, and list those that fail."""
    validated_df = with_failed_fields(
        Sources(spark, data_dir).table("track_messages"), spec
    )
    return validated_df.select("record_id", "gufi", "ts", "is_valid", "failed_fields")


def normalise_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN values and blank strings with null in the position reports."""
    return normalise_missing(Sources(spark, data_dir).table("position_reports"))
