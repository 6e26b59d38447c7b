"""Data quality summaries: table and column profiles, completeness, mismatch rates and filter attrition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null, quoted


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row with the row, column and null cell counts and the total UTF-8 bytes of string data."""
    null_counts = [f"count_if({quoted(name)} IS NULL)" for name in df.columns]
    byte_counts = [
        f"zeroifnull(sum(octet_length({quoted(name)})))"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.selectExpr(
        "count(*) AS row_count",
        f"{len(null_counts)} AS column_count",
        f"{' + '.join(['0L', *null_counts])} AS null_cells",
        f"{' + '.join(['0L', *byte_counts])} AS text_bytes",
    )


def column_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return row and null counts per key and ``feature``, plus min, max and mean for numeric columns."""
    dtypes = dict(df.dtypes)
    summaries = []
    for name in columns:
        numeric_sql = f"double({quoted(name) if dtypes[name] in ('double', 'float', 'int', 'bigint') else 'NULL'})"
        statistics = (
            "count(*) AS row_count",
            f"count_if({quoted(name)} IS NULL) AS null_count",
            f"min({numeric_sql}) AS min_value",
            f"max({numeric_sql}) AS max_value",
            f"avg({numeric_sql}) AS mean_value",
        )
        summaries.append(
            F.struct(F.lit(name).alias("feature"), *map(F.expr, statistics))
        )
    return _aggregate_and_unpivot(df, keys, summaries)


def condition_counts(
    df: DataFrame,
    keys: Sequence[str],
    entity_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count total rows, ``matching_rows`` and distinct ``matching_entities`` per key and named ``condition``.

    Pre-aggregating by entity yields all distinct counts in one pass, whereas multiple
    ``count(DISTINCT ...)`` aggregates would each shuffle their own copy of the rows.
    """
    match_counts = [
        F.count_if(condition).alias(f"_hits{i}")
        for i, condition in enumerate(conditions.values())
    ]
    entity_counts = df.groupBy(*keys, entity_col).agg(
        F.expr("count(*) AS _rows"), *match_counts
    )
    summaries = [
        F.struct(
            F.lit(name).alias("condition"),
            F.expr("sum(_rows) AS row_count"),
            F.expr(f"sum(_hits{i}) AS matching_rows"),
            F.expr(
                f"count({quoted(entity_col)}) FILTER (WHERE _hits{i} > 0) AS matching_entities"
            ),
        )
        for i, name in enumerate(conditions)
    ]
    return _aggregate_and_unpivot(entity_counts, keys, summaries)


def count_non_null(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the total row count and the column's non-null count and percentage."""
    non_null_count = f"count({quoted(column)})"
    return df.selectExpr(
        "count(*) AS row_count",
        f"{non_null_count} AS filled_rows",
        f"try_divide(100 * {non_null_count}, count(*)) AS percent_filled",
    )


def compute_column_coverage(
    df: DataFrame, keys: Sequence[str], entity_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count the rows and distinct entities with a non-null value, per key and column."""
    counts = condition_counts(
        df, keys, entity_col, {name: all_not_null(name) for name in columns}
    )
    return counts.selectExpr(
        *map(quoted, keys),
        "condition AS column_name",
        "row_count",
        "matching_rows AS filled_rows",
        "try_divide(100 * matching_rows, row_count) AS percent_filled",
        "matching_entities AS entities_reached",
    )


def compute_mismatch_rate(
    df: DataFrame, keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Compute how often two columns differ, per key. A null in either column counts as a mismatch."""
    is_equal = f"({quoted(left_col)} = {quoted(right_col)})"
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({is_equal} IS NOT TRUE) AS differing_rows"),
        F.expr(f"count_if({is_equal} IS NULL) AS missing_rows"),
        F.expr(
            f"try_divide(100 * count_if({is_equal} IS NOT TRUE), count(*)) AS percent_differing"
        ),
    )


def compute_filter_attrition(
    counts: DataFrame, keys: Sequence[str], steps: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count the input rows and removed rows per key and filter step.

    ``steps`` maps each step name, in order, to the two columns of ``counts`` whose sums are
    the row counts before and after that step.
    """
    summaries = []
    for step_no, (name, columns) in enumerate(steps.items(), start=1):
        before, after = (f"zeroifnull(sum({quoted(column)}))" for column in columns)
        summaries.append(
            F.struct(
                F.expr(f"{step_no} AS step_no"),
                F.lit(name).alias("step_name"),
                F.expr(f"{before} AS rows_before"),
                F.expr(f"{before} - {after} AS rows_removed"),
                F.expr(
                    f"100 * try_divide({before} - {after}, {before}) AS percent_removed"
                ),
            )
        )
    return _aggregate_and_unpivot(counts, keys, summaries)


def _aggregate_and_unpivot(
    df: DataFrame, keys: Sequence[str], summaries: Sequence[Column]
) -> DataFrame:
    """Aggregate in one pass, then unpivot to one row per struct of aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.array(*summaries).alias("_summaries"))
        .select(*keys, F.inline("_summaries"))
    )
