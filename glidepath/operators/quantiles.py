"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task. This module aggregates each group
into a histogram instead. Cumulative counts identify the buckets that contain the target ranks. Only
those buckets are subdivided until they are small, and the final histogram has one bucket per distinct value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import quoted
from glidepath.operators.columns import union_by_name
from glidepath.operators.joins import is_broadcastable
from glidepath.sources.scratch import materialize

# The first histogram is logarithmic, with buckets about 3% wide, so the value range need not be known.
BUCKETS_PER_LOG_UNIT = 32
BUCKETS_PER_SPLIT = 1024
MAX_ROWS_PER_BUCKET = 1_000_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    max_rows_per_cell: int = MAX_ROWS_PER_BUCKET,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return one row per key with a column for each ``name: (column, probability)`` in ``quantiles``.

    For n sorted values, quantile p is at index p(n - 1), interpolated linearly. Null and NaN are
    ignored; a column with no values has null quantiles, and a key with no values at all is omitted.
    ``count_as`` names an extra column holding the largest n among the input columns. ``df`` is
    scanned twice, so it should be cheap to compute.
    """
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    target_ranks = {
        name: (columns.index(column), f"{float(probability)!r}D * (_total - 1)")
        for name, (column, probability) in quantiles.items()
    }
    contains_rank = " OR ".join(
        f"_measure = {column_index} AND ceil({rank}) >= _before AND floor({rank}) < _before + _rows"
        for column_index, rank in target_ranks.values()
    )
    values_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    candidates = (
        df.selectExpr(
            *map(quoted, keys), f"posexplode(array({values_sql})) AS (_measure, _value)"
        )
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .selectExpr("*", "0L AS _skipped", "bigint(NULL) AS _total")
    )
    bucket_sql = f"floor(signum(_value) * log1p(abs(_value)) * {BUCKETS_PER_LOG_UNIT})"
    while True:
        candidates = candidates.withColumn("_cell", F.expr(bucket_sql))
        buckets = materialize(
            _build_histogram(candidates, keys).filter(contains_rank), "quantile-cells"
        )
        candidates = _filter_to_buckets(
            candidates,
            F.broadcast(buckets) if is_broadcastable(buckets) else buckets,
            keys,
        )
        if buckets.filter(f"_rows > {max_rows_per_cell} AND _low < _high").isEmpty():
            break
        # The target buckets hold a small fraction of the rows. Materialize them so later passes scan only those.
        candidates = materialize(candidates, "quantile-candidates")
        bucket_sql = f"if(_low < _high, floor((_value - _low) / (_high - _low) * {BUCKETS_PER_SPLIT}), 0)"

    distinct_values = _build_histogram(
        candidates.withColumn("_cell", F.expr("_value")), keys
    ).filter(contains_rank)
    agg_sql = {count_as: "max(_total)"} if count_as else {}
    agg_sql |= {
        name: _interpolation_sql(column_index, rank)
        for name, (column_index, rank) in target_ranks.items()
    }
    return distinct_values.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in agg_sql.items())
    )


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)`` with ``exact_quantiles`` as additional columns."""
    aggregated = df.groupBy(*keys).agg(*aggregates)
    if not quantiles:
        return aggregated
    combined = union_by_name(aggregated, exact_quantiles(df, keys, quantiles))
    value_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.expr(f"max({quoted(name)}) AS {quoted(name)}") for name in value_columns)
    )


def _build_histogram(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's row count and value range, and the count of preceding group values in ``_before``.

    ``_skipped`` is the number of values before the parent bucket, and also serves as that bucket's ID.
    """
    parent_window = Window.partitionBy(*keys, "_measure", "_skipped").orderBy("_cell")
    preceding_window = parent_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.groupBy(*keys, "_measure", "_skipped", "_total", "_cell")
        .agg(
            F.expr("count(*) AS _rows"),
            F.expr("min(_value) AS _low"),
            F.expr("max(_value) AS _high"),
        )
        .withColumns(
            {
                "_before": F.expr("_skipped")
                + F.zeroifnull(F.sum("_rows").over(preceding_window)),
                "_total": F.coalesce("_total", F.sum("_rows").over(full_window)),
            }
        )
    )


def _filter_to_buckets(
    candidates: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_conditions = [f"v.{quoted(name)} <=> c.{quoted(name)}" for name in keys]
    join_conditions += [
        f"v.{name} = c.{name}" for name in ("_measure", "_skipped", "_cell")
    ]
    return (
        candidates.alias("v")
        .join(buckets.alias("c"), F.expr(" AND ".join(join_conditions)))
        .selectExpr(
            *(f"v.{quoted(name)}" for name in (*keys, "_measure", "_value")),
            "c._before AS _skipped",
            "c._total",
            "c._low",
            "c._high",
        )
    )


def _interpolation_sql(column_index: int, rank: str) -> str:
    """Build aggregate SQL that interpolates the value at a fractional rank from the adjacent buckets."""
    lower, upper = (
        f"max(_low) FILTER (WHERE _measure = {column_index} AND {round_fn}({rank}) - _before BETWEEN 0 AND _rows - 1)"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({rank} - floor({rank})) FILTER (WHERE _measure = {column_index})"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
