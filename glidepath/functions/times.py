"""Arithmetic on ``TIMESTAMP_NTZ`` values interpreted as UTC.

All arithmetic uses day-time intervals. ``timestampdiff``, ``unix_micros`` and ``date_trunc``
would convert through the session time zone and be an hour off inside a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROSECOND = "INTERVAL '0.000001' SECOND"
EPOCH = datetime(1970, 1, 1)


def to_micros(seconds: float) -> int:
    return round(seconds * MICROS_PER_SECOND)


def time_sql(value: datetime) -> str:
    """Format ``value`` as a ``TIMESTAMP_NTZ`` SQL literal. The datetime must be timezone-naive."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, meaning UTC: {value}")
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def time_literal(value: datetime) -> Column:
    return F.expr(time_sql(value))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(time: ColumnOrName) -> Column:
    return micros_between(time_literal(EPOCH), time)


def add_micros(time: ColumnOrName, micros: Column | int) -> Column:
    return as_column(time) + F.expr(MICROSECOND) * micros


def add_seconds(time: ColumnOrName, seconds: Column | float) -> Column:
    """Add ``seconds`` to a timestamp, rounding to the nearest microsecond."""
    return as_column(time) + F.expr("INTERVAL '1' SECOND") * seconds


def times_within_tolerance(
    left: ColumnOrName, right: ColumnOrName, tolerance_seconds: float
) -> Column:
    """Check whether two timestamps are at most ``tolerance_seconds`` apart; false if either is null."""
    return F.coalesce(
        F.abs(seconds_between(left, right)) <= tolerance_seconds, F.lit(False)
    )


def floor_time(time: ColumnOrName, seconds: float) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the Unix epoch."""
    return add_micros(time, -F.pmod(epoch_micros(time), to_micros(seconds)))


def ceil_time(time: ColumnOrName, seconds: float) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the Unix epoch."""
    return add_micros(time, F.pmod(-epoch_micros(time), to_micros(seconds)))


def local_time(time: ColumnOrName, time_zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone."""
    return F.convert_timezone(F.lit("UTC"), as_column(time_zone), time)


def operational_date(
    time: ColumnOrName, time_zone: ColumnOrName, day_start_hour: int
) -> Column:
    """Return the operational date of a UTC timestamp. Days start at ``day_start_hour`` local time."""
    return add_seconds(local_time(time, time_zone), -3600 * day_start_hour).cast("date")
