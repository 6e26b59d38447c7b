"""Lossless CSV reading and writing.

The dialect is RFC 4180 with a header. Nulls are written as empty fields and empty strings as ``""``.
Leading and trailing whitespace, line breaks, NaN and microsecond timestamp precision are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader that fails on a malformed value, or on a header that differs from its schema."""
    # Spark reads an unquoted empty field as ``nullValue``, then converts every matching string to null.
    # A random sentinel that does not occur in the data ensures only unquoted empty fields become null.
    return spark.read.format("csv").options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        emptyValue="",
        mode="FAILFAST",
        enforceSchema=False,
    )
