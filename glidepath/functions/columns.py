"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    return F.expr(quoted(value)) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this keeps NaN and allows predicate pushdown."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def bin_start(value: ColumnOrName, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return F.floor(as_column(value) / width) * width


def latest_non_null(name: str, order_by: ColumnOrName) -> Column:
    """Aggregate a column to its last non-null value, ordered by ``order_by``."""
    return F.max_by(name, F.when(all_not_null(name), as_column(order_by)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]
