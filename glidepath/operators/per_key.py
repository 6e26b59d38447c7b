"""Per-key top-N, deduplication, aggregation and sampling. All reduce rows on the map side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.draws import uniform_draw
from glidepath.functions.missing import nan_to_null
from glidepath.operators.joins import is_broadcastable
from glidepath.sources.scratch import materialize

KeepPolicy = Literal["first", "last", "unrepeated"]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Columns given by name in ``order`` sort ascending with nulls last. Spark also applies the limit
    within each map task, so a hot key shuffles at most ``n`` rows per task.
    """
    order = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(rows, keys, order, 1, "_number").drop("_number")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_col: str, keep: KeepPolicy
) -> DataFrame:
    """Keep the row with the lowest or highest ``order_col`` per key, or drop duplicated keys entirely."""
    if keep == "first":
        return first_per_key(rows, keys, [order_col])
    if keep == "last":
        return first_per_key(rows, keys, [F.desc(order_col)])
    if keep == "unrepeated":
        key_counts = rows.groupBy(*keys).agg(
            F.count("*").alias("_rows"), F.first(F.struct("*")).alias("_row")
        )
        return key_counts.filter("_rows = 1").select("_row.*")
    raise ValueError(f"unknown keep policy: {keep}")


def collapse_duplicates(rows: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum and the row count in ``copies``."""
    group_columns = [name for name in rows.columns if name != order_col]
    deduplicated = rows.groupBy(*group_columns).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )
    return deduplicated.select(*rows.columns, "copies")


def column_minima(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each column's minimum per key independently, ignoring null and NaN."""
    min_exprs = [
        F.min(nan_to_null(name) if dtype in ("double", "float") else name).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*min_exprs)


def sample_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    n: int,
    seed: int,
    rank_col: str,
) -> DataFrame:
    """Sample ``n`` rows per key, uniformly and without replacement. ``identity`` identifies a row within its key.

    The rows with the lowest random draws are selected. Ranking every row would sort the whole table,
    so a first pass buckets the draws by order of magnitude, and only the buckets that contain a
    selected row are ranked. ``rows`` is scanned twice.
    """
    draw = uniform_draw(seed, "examples", *keys, *identity)
    df = rows.withColumns(
        {"_key": F.struct(*keys), "_magnitude": F.floor(F.log2(draw + 2.0**-53))}
    )
    preceding = (
        Window.partitionBy("_key")
        .orderBy("_magnitude")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        df.groupBy(*keys, "_magnitude")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_key", F.struct(*keys))
    )
    target_buckets = counts.withColumn(
        "_before", F.zeroifnull(F.sum("_rows").over(preceding))
    ).filter(f"_before < {n}")
    bounds = materialize(
        target_buckets.groupBy("_key").agg(F.max("_magnitude").alias("_bound")),
        "draw-bounds",
    )
    pruned = df.join(
        F.broadcast(bounds) if is_broadcastable(bounds) else bounds, "_key"
    ).filter("_magnitude <= _bound")
    return top_per_key(
        pruned.drop("_key", "_magnitude", "_bound"),
        keys,
        [draw, *identity],
        n,
        rank_col,
    )
