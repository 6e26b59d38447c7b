"""Helpers for renaming, selecting, adding and cleaning columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import quoted
from glidepath.functions.missing import blank_to_null, nan_to_null


def add_suffix(df: DataFrame, suffix: str, exclude: Sequence[str]) -> DataFrame:
    """Append ``suffix`` to column names not in ``exclude``, to identify their source after a join."""
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping duplicates and missing columns."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(quoted(name) for name in dict.fromkeys(columns) if name in existing_cols)
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{description} absent from the table: {', '.join(missing_cols)}"
        )


def add_null_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add typed null columns for inputs that are never computed, so that their fill rules apply."""
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


def normalise_missing(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Replace NaN, blank strings and ``null_markers`` with null in ``columns`` (all columns by default)."""
    selected_cols = set(df.columns if columns is None else columns)
    dtypes = {name: dtype for name, dtype in df.dtypes if name in selected_cols}
    string_exprs = {
        name: blank_to_null(name, null_markers)
        for name, dtype in dtypes.items()
        if dtype == "string"
    }
    float_exprs = {
        name: nan_to_null(name)
        for name, dtype in dtypes.items()
        if dtype in ("double", "float")
    }
    return df.withColumns(string_exprs | float_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
