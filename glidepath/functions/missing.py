"""Convert the feeds' missing-value sentinels to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, as_column


def nan_to_null(column: ColumnOrName) -> Column:
    return F.when(~F.isnan(column), as_column(column))


def blank_to_null(column: ColumnOrName, null_values: Sequence[str] = ()) -> Column:
    """Replace strings that are empty, all spaces or in ``null_values`` with null. Other strings are not trimmed."""
    return F.when(~F.trim(column).isin("", *null_values), as_column(column))
