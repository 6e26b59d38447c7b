"""Operators that process each key's rows in order without sending a whole key to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null, latest_non_null
from glidepath.functions.times import epoch_micros, to_micros
from glidepath.operators.columns import union_by_name
from glidepath.operators.skew import hot_keys
from glidepath.operators.slices import (
    HOT_SLICE_DIVISOR,
    DEFAULT_SLICE_WIDTH,
    AXIS_POSITION,
    SLICE,
    SlicedAxis,
)
from glidepath.session import shuffle_partitions

# Rows with a null time are sliced by tie-break, with this many consecutive values per second of slice width.
TIE_BREAKS_PER_SECOND = 1_000
COPIES_PER_CHUNK = 10_000


def range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` for a sorted write, splitting ties by source partition ID."""
    tagged = df.withColumn("_origin", F.spark_partition_id())
    range_cols = [*order_by, "_origin"]
    return (
        tagged.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else tagged.repartitionByRange(*range_cols)
    ).drop("_origin")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_exprs: Sequence[Column],
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Assign one-based row numbers per key, sorted by ``order_by``. Null keys form their own group.

    ``slice_exprs`` bucket the sort order and must be non-decreasing along it, with nulls last.
    Each slice is offset by the row count of the preceding slices. With ``weight_col``, a row
    counts as that many rows and gets the last number in its range.
    """
    row_weight = F.col(weight_col) if weight_col else F.lit(1)
    slice_names = [f"{SLICE}{i}" for i in range(len(slice_exprs))]
    sliced = df.withColumns(dict(zip(slice_names, slice_exprs, strict=True)))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.asc_nulls_last, slice_names))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, *slice_names)
        .agg(F.sum(row_weight).alias("_rows"))
        .withColumn("_rows", F.sum("_rows").over(preceding_window))
        .filter("_rows > 0")
    )
    running_window = (
        Window.partitionBy(*keys, *slice_names)
        .orderBy(F.asc_nulls_first("_is_row"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(
            sliced.withColumns({"_rows": row_weight, "_is_row": F.lit(True)}), offsets
        )
        .withColumn(output_col, F.sum("_rows").over(running_window))
        .filter("_is_row")
        .select(*df.columns, output_col)
    )


def number_in_time_order(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    output_col: str,
    slice_width: float = DEFAULT_SLICE_WIDTH,
    is_skewed: bool | None = None,
) -> DataFrame:
    """Assign one-based row numbers per key, sorted by time (nulls last) and then by the numeric ``tie_break``."""

    def build_slice_exprs(width: float) -> list[Column]:
        axis = SlicedAxis.of(df, time_col, width)
        null_time_slice = F.when(
            ~all_not_null(time_col),
            F.floor(F.col(tie_break) / (width * TIE_BREAKS_PER_SECOND)),
        )
        return [
            axis.slice_of(axis.place(time_col)).alias(SLICE),
            null_time_slice.alias("_timeless"),
        ]

    order_by = [F.asc_nulls_last(time_col), F.asc_nulls_last(tie_break)]
    if is_skewed is None:
        sliced = df.select(*keys, *build_slice_exprs(slice_width))
        is_skewed = bool(hot_keys(sliced, sliced.columns))
    if not is_skewed:
        return number_rows(
            df, keys, order_by, build_slice_exprs(slice_width), output_col
        )

    deduplicated = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    numbered = number_rows(
        deduplicated,
        keys,
        order_by,
        build_slice_exprs(slice_width / HOT_SLICE_DIVISOR),
        "_last",
        "_copies",
    )
    # Restore duplicates in small chunks, repartitioned first so no single task explodes a heavily duplicated row.
    chunks = numbered.selectExpr(
        "*",
        f"explode(sequence(_last - _copies + 1, _last, {COPIES_PER_CHUNK})) AS _first",
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    row_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, _last)))"
    )
    return chunks.repartition(num_partitions, *keys, "_first").select(
        *df.columns, row_numbers.alias(output_col)
    )


def forward_fill_updates(
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    value_cols: Sequence[str],
    slice_width: float = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Return one row per key and timestamp, forward-filling ``value_cols`` with their latest non-null values.

    Among values with the same timestamp, the highest ``tie_break`` wins. Updates with a null key or
    timestamp are dropped.
    """
    axis = SlicedAxis.of(updates, time_col, slice_width)
    merged_updates = (
        updates.filter(all_not_null(*keys, time_col))
        .groupBy(time_col, *keys)
        .agg(
            *(
                latest_non_null(name, F.struct(tie_break)).alias(name)
                for name in value_cols
            )
        )
        .withColumn(SLICE, axis.slice_of(axis.place(time_col)))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_start_values = (
        merged_updates.groupBy(*keys, SLICE)
        .agg(*(latest_non_null(name, time_col).alias(name) for name in value_cols))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in value_cols
            }
        )
    )
    running_window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(F.asc_nulls_first(time_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(merged_updates, slice_start_values)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in value_cols
            }
        )
        .filter(all_not_null(time_col))
        .select(*keys, time_col, *value_cols)
    )


def count_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bins: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """For each row, count the other rows with the same key that fall in each named time bin.

    A bin is a ``[low, high)`` pair of offsets in seconds from the row's timestamp. Counts are differences
    of running totals over one sort, which avoids a self-join. Each key must be small enough for one task
    to sort, such as a runway at one instant. Rows with a null timestamp are dropped.
    """
    window = Window.partitionBy(*keys).orderBy(AXIS_POSITION)
    edges = sorted({edge for bounds in bins.values() for edge in bounds})
    edge_cols = {edge: f"_below{i}" for i, edge in enumerate(edges)}
    running_totals = {
        name: F.count("*").over(
            window.rangeBetween(Window.unboundedPreceding, to_micros(edge) - 1)
        )
        for edge, name in edge_cols.items()
    }
    counts = {
        name: F.expr(f"{edge_cols[high]} - {edge_cols[low]} - {int(low <= 0 < high)}")
        for name, (low, high) in bins.items()
    }
    positioned = df.filter(all_not_null(time_col)).withColumn(
        AXIS_POSITION, epoch_micros(time_col)
    )
    return (
        positioned.withColumns(running_totals)
        .withColumns(counts)
        .drop(AXIS_POSITION, *running_totals)
    )
