"""Error reports for the feed estimates and baseline predictions, neither of which needs a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glidepath.operators import evaluation
from glidepath.operators.evaluation import ACTUAL, PREDICTED
from glidepath.plans import baseline
from glidepath.plans.estimates import (
    build_feed_predictions,
    get_first_landings,
    extract_message_estimates,
)
from glidepath.plans.flights import split_at_cutoff
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT
from glidepath.settings import DEFAULTS
from glidepath.sources.scratch import materialize
from glidepath.sources.tables import Sources

SPLIT_KEYS = (AIRPORT, "split")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's validated best estimate, in seconds and as a timestamp, split at the cutoff."""
    run = Run.open(spark, data_dir)
    split_df = split_at_cutoff(run.training_table(), run.scope)
    return baseline.build_baseline_predictions(split_df, run.scope, run.parameters.spec)


def prediction_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows and flights that violate each validation rule, per airport."""
    run = Run.open(spark, data_dir)
    return baseline.count_rule_violations(
        run.training_table(), run.scope, run.parameters.spec
    )


def training_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and valid rows and flights per airport and split, to check there is enough data to model."""
    run = Run.open(spark, data_dir)
    return baseline.count_by_split(run.training_table(), run.scope, run.parameters.spec)


def baseline_metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all baseline error metrics per airport and split."""
    return evaluation.compute_error_metrics(
        _materialize_baseline_scores(spark, data_dir),
        SPLIT_KEYS,
        DEFAULTS.within_seconds,
    )


def baseline_lookahead_report(
    spark: SparkSession, data_dir: str, bin_seconds: int = DEFAULTS.bin_seconds
) -> DataFrame:
    """Report the baseline's error distribution by actual and by predicted time to landing."""
    return evaluation.build_lookahead_report(
        _materialize_baseline_scores(spark, data_dir), SPLIT_KEYS, bin_seconds
    )


def feed_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the feed estimates, treating each estimate source as a separate model."""
    read_table = Sources(spark, data_dir).table
    landings = get_first_landings(read_table("runway_landings"))
    predictions = build_feed_predictions(
        read_table("flight_messages"),
        read_table("metering_messages"),
        landings,
        DEFAULTS.spec.label_limits,
    )
    return evaluation.compute_error_metrics(
        materialize(predictions, "feed-scores"), ["model"], DEFAULTS.within_seconds
    )


def feed_error_by_lookahead(
    spark: SparkSession, data_dir: str, bin_seconds: int = DEFAULTS.bin_seconds
) -> DataFrame:
    """Compute exact error quantiles of the raw estimates, binned by time to landing."""
    estimates = materialize(
        _load_raw_estimates(spark, data_dir).select(ACTUAL, PREDICTED), "estimates"
    )
    return evaluation.error_by_lookahead(estimates, [], bin_seconds)


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, bin_seconds: int = DEFAULTS.bin_seconds
) -> DataFrame:
    """Approximate ``feed_error_by_lookahead`` in a single pass using sketches, with a small rank error."""
    return evaluation.approximate_error_by_lookahead(
        _load_raw_estimates(spark, data_dir), [], bin_seconds
    )


def percent_within_by_lookahead(
    spark: SparkSession, data_dir: str, bin_seconds: int = DEFAULTS.bin_seconds
) -> DataFrame:
    """Compute the percentage of estimates accurate to within 10, 30 and 60 seconds, per source and lookahead bin."""
    estimates = _load_raw_estimates(spark, data_dir).filter(
        "last_update_source IS NOT NULL"
    )
    return evaluation.within_by_lookahead(
        estimates, ["last_update_source"], bin_seconds, DEFAULTS.within_seconds
    )


def actual_vs_predicted_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of the raw estimates by actual and predicted minutes to landing."""
    return evaluation.count_by_minute_bins(_load_raw_estimates(spark, data_dir), [])


def _materialize_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        baseline_predictions(spark, data_dir).select(*SPLIT_KEYS, ACTUAL, PREDICTED),
        "baseline",
    )


def _load_raw_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    read_table = Sources(spark, data_dir).table
    landings = get_first_landings(read_table("runway_landings"))
    return extract_message_estimates(
        read_table("flight_messages"), landings, DEFAULTS.spec.label_limits
    )
