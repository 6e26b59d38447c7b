"""The airports and time windows that one plan covers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.times import time_sql
from glidepath.settings import Airport
from glidepath.sources.schemas import SOURCE_SCHEMAS
from glidepath.sources.tables import create_local_dataframe

MAX_WINDOWS = 100_000

AIRPORT = "airport_icao"
WINDOW = "time_window"
INSTANT = (AIRPORT, "gufi", "ts")


class Scope:
    """Run settings as a broadcast table, so a single scan of a feed covers all airports.

    ``keys`` identifies each row's airport and, with ``by_window``, its window name, which lets
    one plan build several batches for the same airport. The window bounds are exposed as the
    ``window_start`` and ``window_end`` settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        airports: Sequence[Airport],
        *,
        by_window: bool = False,
    ):
        if len(airports) > MAX_WINDOWS:
            raise ValueError(
                f"more than {MAX_WINDOWS} airport windows; divide them over several runs"
            )
        self.spark = spark
        self.airports = list(airports)
        self.by_window = by_window
        self.keys = [AIRPORT, WINDOW] if by_window else [AIRPORT]
        self.flight_keys = [*self.keys, "gufi"]

    @property
    def codes(self) -> list[str]:
        return sorted({airport.airport_icao for airport in self.airports})

    @property
    def model_uris(self) -> dict[str, str | None]:
        """The configured runway classifier URI for each airport."""
        return {
            airport.airport_icao: airport.arr_rwy_model_uri for airport in self.airports
        }

    @property
    def parts(self) -> list[str]:
        """The partition name of each airport or window in a table partitioned by ``keys``."""
        if self.by_window:
            return [
                f"{airport.airport_icao}/{airport.window_name}"
                for airport in self.airports
            ]
        return [airport.airport_icao for airport in self.airports]

    def windows(self) -> Scope:
        return Scope(self.spark, self.airports, by_window=True)

    def batches(self) -> Scope:
        return Scope(
            self.spark,
            [batch for airport in self.airports for batch in airport.batches()],
            by_window=True,
        )

    def settings(self, *columns: str) -> DataFrame:
        """Return one row per airport or window, with the keys and the requested settings."""
        return self._table.selectExpr(*self.keys, *columns)

    def attach(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Broadcast-join the requested settings to ``df``, which must already contain ``keys``."""
        return df.join(F.broadcast(self.settings(*columns)), self.keys, how)

    def locate(
        self, df: DataFrame, code_col: str, *columns: str, by: str = AIRPORT
    ) -> DataFrame:
        """Inner-join rows to in-scope airports on ``code_col``, once per window, adding keys, bounds and settings."""
        codes = sorted({getattr(airport, by) for airport in self.airports})
        settings = self.settings(
            f"{by} AS {code_col}", "window_start", "window_end", *columns
        )
        return df.filter(F.expr(code_col).isin(codes)).join(
            F.broadcast(settings), code_col
        )

    def in_window(
        self, time_col: str, hours_before: int = 0, hours_after: int = 0
    ) -> Column:
        """Check whether a timestamp is within its row's window (inclusive), extended by the given hours."""
        return self.in_period(time_col, hours_before, hours_after) & F.expr(
            f"{time_col} >= window_start - INTERVAL {hours_before} HOURS"
            f" AND {time_col} <= window_end + INTERVAL {hours_after} HOURS"
        )

    def in_period(
        self, time_col: str, hours_before: int = 0, hours_after: int = 0
    ) -> Column:
        """Check a timestamp against the outer bounds of all windows, using literals to allow predicate pushdown."""
        if not self.airports:
            return F.lit(False)
        earliest = min(airport.start_time for airport in self.airports) - timedelta(
            hours=hours_before
        )
        latest = max(airport.end_time for airport in self.airports) + timedelta(
            hours=hours_after
        )
        return F.expr(
            f"{time_col} >= {time_sql(earliest)} AND {time_col} <= {time_sql(latest)}"
        )

    @cached_property
    def _table(self) -> DataFrame:
        rows = [
            {**asdict(airport), WINDOW: airport.window_name}
            for airport in self.airports
        ]
        table = create_local_dataframe(
            self.spark, rows, f"{SOURCE_SCHEMAS['airports']}, {WINDOW} string"
        )
        return table.withColumnsRenamed(
            {"start_time": "window_start", "end_time": "window_end"}
        )
