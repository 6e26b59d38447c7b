"""Build regular time grids and resample irregular updates onto them.

A *span* is a row with a start and an end time. Its *instants* are the grid timestamps at each step
from start to end, inclusive. A span with null or reversed bounds has none. Spans are evaluated more
than once, so they should be cheap to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, as_column, latest_non_null
from glidepath.functions.times import (
    MICROS_PER_SECOND,
    add_micros,
    micros_between,
    to_micros,
)
from glidepath.operators.columns import union_by_name
from glidepath.operators.joins import lookup_join
from glidepath.operators.skew import SkewProfile
from glidepath.session import choose_task_count

# Maximum instants generated per chunk, so a start time that is years too early produces many
# short arrays instead of one that exhausts a task's memory.
STEPS_PER_RUN = 4096

# (min, max) per task. A task may have to sort its instants, at a few hundred bytes each.
INSTANTS_PER_TASK = (25_000, 1_000_000)


def instant_count(
    start: ColumnOrName,
    end: ColumnOrName,
    step_seconds: float,
    *,
    before_end: bool = False,
) -> Column:
    """Count a span's instants without generating them. ``before_end`` makes the end exclusive."""
    step_micros = to_micros(step_seconds)
    if step_micros <= 0:
        raise ValueError("the step must be positive")
    padded_duration = micros_between(start, end) + (
        step_micros - 1 if before_end else step_micros
    )
    return F.greatest(
        F.call_function("div", padded_duration, F.lit(step_micros)), F.lit(0)
    )


def build_time_grid(
    spans: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    step_seconds: float,
    time_col: str,
) -> DataFrame:
    """Explode each span into one row per instant, with the timestamp in ``time_col`` and a zero-based ``step_no``."""
    bounded_spans = _with_span_bounds(spans, start, end, step_seconds)
    num_tasks, _ = _estimate_workload(bounded_spans)
    chunks = _split_step_ranges(
        bounded_spans.selectExpr("*", "0L AS _from")
    ).repartition(num_tasks)
    return _explode_instants(chunks, step_seconds, time_col).select(
        *spans.columns, time_col, "step_no"
    )


def forward_fill_on_grid(
    spans: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    start: ColumnOrName,
    end: ColumnOrName,
    step_seconds: float,
    time_col: str,
    tie_break: str,
    attributes: DataFrame | None = None,
    skew: SkewProfile | None = None,
    countdowns: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Like ``build_time_grid``, but also forward-fill each value column of ``updates`` with its latest non-null value.

    There must be one span per key. Among values with the same timestamp, the highest ``tie_break`` wins.
    To keep a message intact, nulls included, pass its fields as one struct. ``attributes`` is left-joined
    before the instants are generated, on whichever keys it contains, and must be unique on them.
    ``skew`` supplies the hot keys of ``updates``, if known. Each entry in ``countdowns`` adds the
    seconds from the instant to a target time derived from the span and its latest values.

    The grid is far larger than the updates, so it is generated last and never shuffled. Each
    update is first aligned to the earliest instant at or after it, and updates for the same instant
    are combined map-side. That leaves at most one row per key and instant, regardless of the
    number of updates, so a hot key cannot skew the forward-fill window.
    """
    value_cols = [
        name for name in updates.columns if name not in (*keys, time_col, tie_break)
    ]
    bounded_spans = _with_span_bounds(spans, start, end, step_seconds)
    num_tasks, has_long_span = _estimate_workload(bounded_spans)
    last_instant = add_micros(
        "_start", F.expr(f"(_until - 1) * {to_micros(step_seconds)}")
    ).alias("_last")
    grid_bounds = bounded_spans.select(*keys, "_start", last_instant)
    # This join's tasks also sort the updates for aggregation, so scale the task count with the grid size.
    joined = lookup_join(
        updates, grid_bounds, keys, spread_by=time_col, skew=skew, min_tasks=num_tasks
    )
    visible_updates = joined.filter(as_column(time_col) <= F.col("_last"))
    first_step = instant_count("_start", time_col, step_seconds, before_end=True).alias(
        "_from"
    )
    aligned = visible_updates.select(
        *keys, first_step, F.struct(time_col, tie_break).alias("_order"), *value_cols
    )

    window = Window.partitionBy(*keys).orderBy("_from")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    fill_exprs = [
        F.last(name, ignorenulls=True).over(running_window).alias(name)
        for name in value_cols
    ]
    intervals = (
        union_by_name(aligned, bounded_spans.selectExpr(*keys, "0L AS _from"))
        .groupBy(*keys, "_from")
        .agg(*(latest_non_null(name, "_order").alias(name) for name in value_cols))
        .repartition(num_tasks, *keys)
        .select(
            *keys, "_from", F.lead("_from").over(window).alias("_next"), *fill_exprs
        )
    )
    if attributes is not None:
        bounded_spans = bounded_spans.join(
            attributes, [name for name in keys if name in attributes.columns], "left"
        )
    # Force a sort-merge join: a broadcast could swap the sides and lose the partitioning sized for the grid.
    intervals = intervals.join(bounded_spans.hint("merge"), list(keys)).withColumn(
        "_until", F.coalesce("_next", "_until")
    )
    # Spark subtracts timestamps via calendar objects, so do it once per interval rather than per instant.
    target_offsets = {
        name: micros_between("_start", target_time)
        for name, target_time in (countdowns or {}).items()
    }
    remaining_seconds = {
        name: (as_column(name) - F.col("step_no") * to_micros(step_seconds))
        / MICROS_PER_SECOND
        for name in target_offsets
    }
    chunks = _split_step_ranges(intervals.withColumns(target_offsets))
    if has_long_span:
        chunks = chunks.repartition(num_tasks, *keys, "_from")
    return (
        _explode_instants(chunks, step_seconds, time_col)
        .withColumns(remaining_seconds)
        .drop("_start", "_from", "_next", "_until")
    )


def _with_span_bounds(
    spans: DataFrame, start: ColumnOrName, end: ColumnOrName, step_seconds: float
) -> DataFrame:
    bounds = {
        "_start": as_column(start),
        "_until": instant_count(start, end, step_seconds),
    }
    return spans.filter(as_column(start) <= as_column(end)).withColumns(bounds)


def _estimate_workload(bounded_spans: DataFrame) -> tuple[int, bool]:
    """Return the task count for the grid and whether any span is too long for a single task.

    Spark cannot estimate either, because it only sees the size of the spans before they are exploded.
    """
    total_instants, max_instants = bounded_spans.selectExpr(
        "zeroifnull(sum(_until))", "zeroifnull(max(_until))"
    ).first()
    num_tasks = choose_task_count(
        bounded_spans.sparkSession, total_instants, INSTANTS_PER_TASK
    )
    return num_tasks, max_instants > max(total_instants / num_tasks, STEPS_PER_RUN)


def _split_step_ranges(intervals: DataFrame) -> DataFrame:
    """Split each step range ``[_from, _until)`` into chunks of at most ``STEPS_PER_RUN`` steps."""
    return intervals.withColumn(
        "_from", F.expr(f"explode(sequence(_from, _until - 1, {STEPS_PER_RUN}))")
    )


def _explode_instants(
    chunks: DataFrame, step_seconds: float, time_col: str
) -> DataFrame:
    steps = chunks.selectExpr(
        "*",
        f"explode(sequence(_from, least(_from + {STEPS_PER_RUN}, _until) - 1)) AS step_no",
    )
    return steps.withColumn(
        time_col, add_micros("_start", F.expr(f"step_no * {to_micros(step_seconds)}"))
    )
