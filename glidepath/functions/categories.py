"""One-hot encoding against a known list of categories.

A one-hot vector is represented by its category index, or null for the all-zero vector.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, as_column


def category_index(categories: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the zero-based index of ``value`` in the ``categories`` array, or null if not found."""
    position = F.array_position(categories, as_column(value))
    return (F.nullifzero(position) - 1).cast("int")


def literal_category_index(categories: Sequence[str], value: ColumnOrName) -> Column:
    """Apply ``category_index`` to a constant list of categories."""
    return category_index(
        _json_literal(json.dumps(list(categories)), "array<string>"), value
    )


def lookup_constant(constants: Sequence[Any], sql_type: str, index: Column) -> Column:
    """Look up a constant by each row's zero-based index. Constants are deduplicated in the query plan."""
    index_by_json: dict[str, int] = {}
    indices = [
        index_by_json.setdefault(json.dumps(constant), len(index_by_json))
        for constant in constants
    ]
    distinct_values = _json_literal(
        f"[{', '.join(index_by_json)}]", f"array<{sql_type}>"
    )
    return F.get(
        distinct_values, F.get(_json_literal(json.dumps(indices), "array<int>"), index)
    )


def _json_literal(json_text: str, sql_type: str) -> Column:
    """Build a literal from JSON so it reaches the JVM in one call at any size. The optimizer parses it once."""
    return F.from_json(F.lit(json_text), sql_type)
