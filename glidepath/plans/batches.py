"""Assign messages to overlapping batch windows and merge the per-batch training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.operators.columns import union_by_name
from glidepath.operators.per_key import deduplicate_by_key
from glidepath.plans.extracts import DESTINATION
from glidepath.plans.scope import AIRPORT, INSTANT, WINDOW, Scope
from glidepath.session import choose_task_count
from glidepath.settings import Parameters
from glidepath.spec import LANDING_TIME

# Minimum and maximum number of rows sorted by each merge task, at about 500 bytes per row.
MERGED_ROWS_PER_TASK = (25_000, 250_000)


def assign_messages_to_batches(messages: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per message and matching batch window of its destination, with a zero-based batch number."""
    batches = scope.batches()
    assigned = batches.locate(messages, DESTINATION).filter(batches.in_window("ts"))
    return scope.attach(assigned, "window_start AS run_start", "batch_days").selectExpr(
        AIRPORT,
        "int((window_start - run_start) div make_dt_interval(batch_days)) AS batch_no",
        "window_start AS batch_start",
        "window_end AS batch_end",
        "record_id",
        "gufi",
        "ts",
    )


def merge_batches(
    batch_tables: DataFrame, scope: Scope, parameters: Parameters
) -> DataFrame:
    """Merge the scope's per-batch training tables, keeping the latest batch's row per flight and timestamp.

    A batch's timestamps range from the start of its lookback to one step after its end, so only rows
    near a boundary can overlap another batch, and only those are shuffled. They are counted first so
    that the task count grows with the data instead of the task size. ``batch_tables`` should be materialized.
    """
    prev_batch_bound = f"window_start + make_dt_interval(overlap_days, 0, 0, {parameters.step_seconds}) AS _earlier"
    next_batch_bound = f"window_start + make_dt_interval(batch_days, {-parameters.lookback_hours}) AS _later"
    df = scope.batches().attach(
        batch_tables, "window_start AS batch_start", prev_batch_bound, next_batch_bound
    )
    in_overlap = F.expr("ts <= _earlier OR ts >= _later")
    overlap = df.filter(in_overlap)
    # Without this repartition Spark also sorts before the shuffle, where one input split of these
    # compact files contains millions of rows.
    shuffled = overlap.repartition(
        choose_task_count(scope.spark, overlap.count(), MERGED_ROWS_PER_TASK),
        AIRPORT,
        "gufi",
    )
    merged = union_by_name(
        df.filter(~in_overlap),
        deduplicate_by_key(shuffled, INSTANT, "batch_start", "last"),
    )
    # The last batch extends past the end of the run, so drop flights that landed after the run ended.
    trimmed = scope.attach(merged, "window_end").filter(f"{LANDING_TIME} <= window_end")
    return trimmed.drop(WINDOW, "_earlier", "_later", "window_end")
