"""Row keys and column helpers for corpora whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<content: bigint, id: bigint>"


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null join key that is equal only for rows with the same id and content.

    Duplicate texts have different ids, so they are distributed evenly and do not skew the join.
    """
    # Match the stored key's type exactly. Otherwise, joining to it adds a cast that forces another shuffle.
    return F.struct(F.xxhash64(id_column, content_column), F.xxhash64(id_column)).cast(
        ROW_KEY_TYPE
    )


def content_key(*columns: str) -> Column:
    """Return a 128-bit fingerprint of the columns."""
    return F.struct(
        F.xxhash64(*columns).alias("content"),
        F.xxhash64(F.lit(1), *columns).alias("id"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_working"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column with the same name."""
    name = unused_column_name(df)
    df = df.withColumn(name, struct_column)
    return df.withColumns(
        {field: df[name][field] for field in df.schema[name].dataType.names}
    ).drop(name)
