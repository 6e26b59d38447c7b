"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from glidepath.sources.schemas import SOURCE_SCHEMAS, parse_column_types
from glidepath.sources.tables import create_local_dataframe

# 30 minutes before DST starts in the test session's time zone, so that offsets span the DST gap.
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 30)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIMESTAMP + timedelta(seconds=seconds)


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. Numbers in timestamp columns are seconds after ``BASE_TIMESTAMP``."""
    column_types = parse_column_types(schema)

    def convert_value(name, value):
        return (
            timestamp_at(value)
            if column_types[name] == "timestamp_ntz" and isinstance(value, int | float)
            else value
        )

    return create_local_dataframe(
        spark,
        [
            {n: convert_value(n, v) for n, v in zip(column_types, row, strict=True)}
            for row in rows
        ],
        schema,
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet. Any table missing from ``tables`` is written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        arrow_schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in parse_column_types(schema).items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        # DuckDB underestimates the expanded grid's cardinality and would otherwise plan a nested-loop as-of join.
        connection.execute("SET asof_loop_join_threshold = 0")
        for name in SOURCE_SCHEMAS:
            scan = f"read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance; null is distinct from NaN."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
