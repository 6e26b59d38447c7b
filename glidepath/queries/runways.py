"""Queries for runway prediction, runway congestion and distance to the runway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glidepath.jobs.outputs import log_report
from glidepath.operators.audits import compute_mismatch_rate, count_non_null
from glidepath.plans.flights import filter_before_cutoff
from glidepath.plans.run import Run
from glidepath.plans.runways import (
    compute_runway_distances,
    compute_runway_probabilities,
    touchdown_points,
)
from glidepath.plans.scope import AIRPORT
from glidepath.sources.scratch import materialize
from glidepath.spec import METERED_RUNWAY, PREDICTED_RUNWAY


def score_runway_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a runway per feature row with the airport's configured classifier version, and log coverage."""
    scored_df = Run.open(spark, data_dir).scored_runway_features()
    log_report("runway predictions", count_non_null(scored_df, PREDICTED_RUNWAY))
    return scored_df.select("record_id", AIRPORT, "gufi", "lookahead", PREDICTED_RUNWAY)


def runway_disagreement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mismatch rate between predicted and metered runways over each airport's snapshots."""
    return compute_mismatch_rate(
        Run.open(spark, data_dir).snapshot_table(),
        [AIRPORT],
        PREDICTED_RUNWAY,
        METERED_RUNWAY,
    )


def runway_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count other flights due on the same runway shortly before and after each flight, at 30-second intervals."""
    return Run.open(spark, data_dir).neighbour_counts()


def metering_runway_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each actual runway given the metered runway and the time to landing."""
    run = Run.open(spark, data_dir)
    metering_df = run.extract("metering_feed")
    landings_df = run.extract("surveillance_landings")
    return compute_runway_probabilities(
        metering_df, landings_df, run.scope, run.parameters.bin_seconds
    )


def runway_touchdown_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median touchdown position per runway from landings before the test cutoff."""
    return _compute_touchdown_points(Run.open(spark, data_dir))


def distance_to_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track update's distance to the touchdown point of the flight's metered runway at that time."""
    run = Run.open(spark, data_dir)
    touchdown_df = materialize(_compute_touchdown_points(run), "touchdown-points")
    return compute_runway_distances(
        run.extract("track_feed"), run.extract("metering_feed"), touchdown_df, run.scope
    )


def _compute_touchdown_points(run: Run) -> DataFrame:
    return touchdown_points(
        filter_before_cutoff(run.flights, run.scope), run.scope.keys
    )
