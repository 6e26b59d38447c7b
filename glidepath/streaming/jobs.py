"""Streaming jobs that share their logic with the batch plans and converge to the same results.

Messages can arrive days late and must still be processed, so no watermark could safely evict state.
The jobs therefore keep their state in the tables they maintain instead of a state store. Each job
writes its checkpoint under its ``path`` and resumes from it on restart.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from glidepath.functions.columns import all_not_null
from glidepath.functions.times import floor_time
from glidepath.models.landing import LandingModel, score_by_airport
from glidepath.operators.columns import union_by_name
from glidepath.operators.evaluation import ACTUAL, PREDICTED, with_errors
from glidepath.operators.per_key import column_minima
from glidepath.plans import extracts
from glidepath.plans.baseline import ESTIMATED, with_actual_and_estimate
from glidepath.plans.estimates import (
    ESTIMATE_FIELDS,
    best_estimate_time,
    get_first_landings,
    extract_message_estimates,
)
from glidepath.plans.guards import PREDICTED_TIME
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT, INSTANT
from glidepath.session import enable_concurrent_writers
from glidepath.sources.scratch import materialize
from glidepath.spec import BEST_TIME
from glidepath.streaming.feeds import FeedReader
from glidepath.streaming.sinks import BATCH, DAY, DailyLog, UpsertTable, day_of
from glidepath.streaming.touchdowns import TouchdownMatcher


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query that is ready to start. ``read`` returns the current contents of its output table."""

    writer: DataStreamWriter
    path: str
    read: Callable[[], DataFrame]

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        return self.writer.trigger(**trigger_options).start(
            checkpointLocation=f"{self.path}/checkpoint"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def flow_estimate_ingest(run: Run, feeds: FeedReader, path: str) -> StreamingJob:
    """Build a job that ingests the flow-estimate extract, deduplicating redelivered records by ``record_id``."""
    estimates_df = extracts.flow_estimates(
        feeds("flight_messages"), run.scope, run.parameters.lookback_hours
    )
    dated_df = estimates_df.withColumn(DAY, day_of("ts"))
    table = DailyLog(run.spark, f"{path}/rows", dated_df.schema, [AIRPORT])
    writer = dated_df.writeStream.foreachBatch(
        partial(table.append_unseen, identity="record_id")
    )
    return StreamingJob(writer, path, lambda: table.read().drop(DAY, BATCH))


def first_tracked(run: Run, feeds: FeedReader, path: str) -> StreamingJob:
    """Build a job that upserts each flight's first-tracked time whenever an earlier message arrives."""
    keys = run.scope.flight_keys
    tracked_df = extracts.filter_tracked_messages(
        feeds("flight_messages"), run.scope, run.parameters.lookback_hours
    )
    return _build_upsert_job(
        tracked_df.selectExpr(*keys, "ts AS time_first_tracked"),
        path,
        partial(column_minima, keys=keys),
    )


def current_best_estimate(run: Run, feeds: FeedReader, path: str) -> StreamingJob:
    """Build a job that keeps each flight's latest estimates by event time, not arrival order, and selects the best."""
    scope = run.scope
    lookback_hours = run.parameters.lookback_hours
    keys = run.scope.flight_keys
    messages_df = feeds("flight_messages")
    destinations_df = materialize(run.destinations(), "destinations")
    updates_df = union_by_name(
        extracts.flow_estimates(messages_df, scope, lookback_hours),
        extracts.metering_feed(
            feeds("metering_messages"), destinations_df, scope, lookback_hours
        ),
        extracts.filter_tracked_messages(messages_df, scope, lookback_hours).selectExpr(
            *keys, "ts AS time_first_tracked"
        ),
    )
    timestamped_exprs = [
        f"if({name} IS NULL, NULL, struct(ts, record_id, {name} AS value)) AS {name}"
        for name in ESTIMATE_FIELDS
    ]

    def merge_estimates(df: DataFrame) -> DataFrame:
        latest_aggs = (F.max(name).alias(name) for name in ("ts", *ESTIMATE_FIELDS))
        return df.groupBy(*keys).agg(
            F.expr("min(time_first_tracked) AS time_first_tracked"), *latest_aggs
        )

    def select_best_estimate(df: DataFrame) -> DataFrame:
        estimates_df = df.withColumns(
            {name: F.col(f"{name}.value") for name in ESTIMATE_FIELDS}
        )
        best_time_col = best_estimate_time("ts", run.parameters).alias(BEST_TIME)
        return estimates_df.filter(all_not_null("ts")).select(
            *keys, "ts", *ESTIMATE_FIELDS, best_time_col
        )

    changes_df = updates_df.filter(all_not_null("gufi")).selectExpr(
        *keys, "time_first_tracked", "ts", *timestamped_exprs
    )
    return _build_upsert_job(changes_df, path, merge_estimates, select_best_estimate)


def landing_position(run: Run, feeds: FeedReader, path: str) -> StreamingJob:
    """Build a job that upserts each flight's touchdown position whenever a late message gives a closer match."""
    matcher = TouchdownMatcher(
        run, feeds("flight_messages"), feeds("position_reports"), f"{path}/halves"
    )
    table = UpsertTable(
        run.spark,
        f"{path}/rows",
        matcher.pair_schema,
        partial(extracts.best_pairs, scope=run.scope),
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(matcher.new_pairs(batch_df, batch_id), batch_id)

    writer = matcher.halves.writeStream.foreachBatch(upsert_matches)
    return StreamingJob(
        writer,
        path,
        lambda: extracts.as_extract(table.read(), "landing_position", run.scope),
    )


def hourly_estimate_error(run: Run, feeds: FeedReader, path: str) -> StreamingJob:
    """Build a job that computes the mean estimate error against known landings, per source and hour sent."""
    landings_df = materialize(
        get_first_landings(run.sources.table("runway_landings")), "landings"
    )
    estimates_df = extract_message_estimates(
        feeds("flight_messages"), landings_df, run.parameters.spec.label_limits
    )
    keys = ["last_update_source", "hour_start"]
    sum_columns = ["num_samples", "error", "absolute_error"]
    changes_df = (
        with_errors(estimates_df.filter(all_not_null("last_update_source")))
        .withColumns(
            {"hour_start": floor_time("ts", 3600), "num_samples": F.expr("1L")}
        )
        .select(*keys, *sum_columns)
    )
    mean_exprs = [
        "error / num_samples AS mean_error",
        "absolute_error / num_samples AS mean_absolute_error",
    ]
    return _build_upsert_job(
        changes_df,
        path,
        merge=lambda df: df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        ),
        present=lambda df: df.selectExpr(*keys, "num_samples", *mean_exprs),
    )


def score_snapshots(
    snapshots: DataFrame, models: Mapping[str, LandingModel], path: str
) -> StreamingJob:
    """Build a job that predicts a landing time for each incoming snapshot using already fitted models."""
    scored_df = score_by_airport(with_actual_and_estimate(snapshots), models)
    output_df = scored_df.select(*INSTANT, ACTUAL, ESTIMATED, PREDICTED, PREDICTED_TIME)
    enable_concurrent_writers(snapshots.sparkSession)
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy(AIRPORT)
        .option("path", f"{path}/rows")
    )
    reader = snapshots.sparkSession.read.schema(output_df.schema)
    return StreamingJob(
        writer, path, lambda: reader.parquet(f"{path}/rows").select(*output_df.columns)
    )


def _build_upsert_job(
    changes_df: DataFrame,
    path: str,
    merge: Callable[[DataFrame], DataFrame],
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingJob:
    table = UpsertTable(
        changes_df.sparkSession, f"{path}/rows", changes_df.schema, merge
    )
    return StreamingJob(
        changes_df.writeStream.foreachBatch(table.upsert),
        path,
        lambda: present(table.read()),
    )
