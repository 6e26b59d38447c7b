"""Range partitioning of a key's rows into fixed-width slices along an ordered axis.

A window partitioned by flight sends each flight to one task, and a flight that was never closed
can account for a third of a feed. The ordered operators therefore partition by key *and slice*, and
propagate only the state needed across slices: one row, one value or one count.

Slicing cannot separate rows at the same axis position, such as many duplicates of one message. The
operators therefore check for a *hot* slice first. If there is one, they merge such rows on the map
side and use narrower slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from glidepath.functions.columns import as_column
from glidepath.functions.missing import nan_to_null
from glidepath.functions.times import epoch_micros, to_micros

AXIS_POSITION = "_place"
SLICE = "_slice"
DEFAULT_SLICE_WIDTH = 3600
HOT_SLICE_DIVISOR = 60


@dataclass(frozen=True)
class SlicedAxis:
    """A time or numeric axis divided into slices of ``width`` seconds or units."""

    is_time: bool
    width: float

    @classmethod
    def of(cls, df: DataFrame, column: str, width: float) -> SlicedAxis:
        dtype = df.schema[column].dataType
        if not isinstance(dtype, TimestampNTZType | NumericType):
            raise TypeError(
                f"{column} must be a zone-less timestamp or a number, not {dtype.simpleString()}"
            )
        if width <= 0:
            raise ValueError("the slice width must be positive")
        return cls(isinstance(dtype, TimestampNTZType), width)

    def length(self, distance: float) -> float:
        """Convert a distance to axis units: seconds to microseconds on a time axis, otherwise unchanged."""
        return to_micros(distance) if self.is_time else distance

    def place(self, column: str) -> Column:
        """Return a value's axis position, in epoch microseconds for a timestamp. Null and NaN map to null."""
        return epoch_micros(column) if self.is_time else nan_to_null(column)

    def slice_of(self, position: Column) -> Column:
        return F.floor(position / self.length(self.width))

    def copy_to_slices(self, df: DataFrame, before: float, after: float) -> DataFrame:
        """Replicate each row to every slice that overlaps ``[position - before, position + after]``."""
        position = as_column(AXIS_POSITION)
        # The margin covers rounding errors at slice boundaries. Extra copies do not affect the result.
        margin = self.length(self.width) * 1e-9
        first_slice = self.slice_of(position - (self.length(before) + margin))
        last_slice = self.slice_of(position + (self.length(after) + margin))
        return df.withColumn(SLICE, F.explode(F.sequence(first_slice, last_slice)))
