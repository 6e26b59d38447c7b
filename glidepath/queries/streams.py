"""Queries that run a streaming job over replayed source tables and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from glidepath.functions.times import floor_time
from glidepath.jobs.modelling import fit_from_sources
from glidepath.jobs.outputs import Outputs
from glidepath.models.regressors import Forest
from glidepath.plans.run import Run
from glidepath.sources.scratch import temporary_folder
from glidepath.streaming import jobs
from glidepath.streaming.feeds import FeedReader, replay_as_stream, replay_feeds

# Each flight's snapshots are replayed in time buckets of this duration.
SNAPSHOT_DELIVERY_SECONDS = 1800


def stream_flow_estimate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flow estimate stream with exactly-once semantics."""
    return _run_on_replayed_feeds(spark, data_dir, jobs.flow_estimate_ingest)


def stream_first_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain first-tracked times, correcting them when earlier messages arrive late."""
    return _run_on_replayed_feeds(spark, data_dir, jobs.first_tracked)


def stream_current_best_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each flight's current best landing estimate from the flow and metering feeds."""
    return _run_on_replayed_feeds(spark, data_dir, jobs.current_best_estimate)


def stream_landing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's touchdown position from the landing and position feeds."""
    return _run_on_replayed_feeds(spark, data_dir, jobs.landing_position)


def stream_hourly_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the error of incoming estimates by source and hour."""
    return _run_on_replayed_feeds(spark, data_dir, jobs.hourly_estimate_error)


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each airport's forest, then score the training table as a stream with the loaded models."""
    run = Run.open(spark, data_dir)
    outputs = Outputs(spark)
    training_df, _ = fit_from_sources(run, outputs, [Forest()])
    models = outputs.models().load_all(run.scope.codes, Forest.kind)
    snapshot_stream = replay_as_stream(
        training_df, ["gufi", floor_time("ts", SNAPSHOT_DELIVERY_SECONDS)]
    )
    return jobs.score_snapshots(
        snapshot_stream, models, outputs.path_of("streams", "predictions")
    ).catch_up()


def _run_on_replayed_feeds(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Run, FeedReader, str], jobs.StreamingJob],
) -> DataFrame:
    run = Run.open(spark, data_dir)
    return job(
        run, replay_feeds(run.sources), temporary_folder(spark, "stream")
    ).catch_up()
