"""Parallel JDBC reads from source databases, partitioned by day.

``DatabaseSources`` lets any job read its feeds from a database. Alternatively, an extract can be a
stored query with the named parameters ``:airport``, ``:start_time`` and ``:end_time``. The same SQL
runs unchanged in the database or in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property
from importlib.resources import files
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.times import EPOCH, time_literal
from glidepath.operators.columns import union_by_name
from glidepath.settings import Airport, split_window
from glidepath.sources.schemas import SOURCE_SCHEMAS, TIME_COLUMNS, parse_column_types
from glidepath.sources.tables import Sources, create_local_dataframe

QueryParameters = Mapping[str, str | datetime]

ONE_DAY = timedelta(days=1)

# Also match comments, string literals and ``::`` casts so that substitution skips them.
_PARAMETER_PATTERN = re.compile(r"--.*|'[^']*'|::|:([A-Za-z_]\w*)")


def load_query(name: str) -> str:
    """Load a SQL query bundled with the package."""
    return (
        files(__package__)
        .joinpath("stored_queries", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def bind_parameters(query: str, params: QueryParameters) -> str:
    """Inline named parameters as standard SQL literals, since Spark's JDBC source cannot bind them."""

    def render_literal(match: re.Match[str]) -> str:
        if match[1] is None:
            return match[0]
        if match[1] not in params:
            raise ValueError(f"the query has the unknown parameter {match[0]}")
        value = params[match[1]]
        if isinstance(value, datetime):
            return f"CAST('{value:%Y-%m-%d %H:%M:%S.%f}' AS TIMESTAMP)"
        if "\\" in value:
            raise ValueError(f"databases disagree on what a backslash means: {value}")
        return "'" + value.replace("'", "''") + "'"

    return _PARAMETER_PATTERN.sub(render_literal, query)


def build_chunk_predicates(
    time_column: str, start: datetime, end: datetime, chunk: timedelta
) -> list[str]:
    """Build one SQL predicate per chunk of a time window. Every row matches exactly one.

    The first and last predicates are open-ended and rely on the query's own bounds, so the first
    chunk covers the lookback and the last includes the end time.
    """
    boundaries = [
        bind_parameters(":cut", {"cut": boundary})
        for boundary, _ in split_window(start, end, chunk)[1:]
    ]
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{time_column} >= {lower} AND {time_column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [
        f"{time_column} < {boundaries[0]} OR {time_column} IS NULL",
        *inner_predicates,
        f"{time_column} >= {boundaries[-1]}",
    ]


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``options`` are Spark's JDBC options, such as the user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    def read(self, table: str, predicates: list[str]) -> DataFrame:
        """Read a table or subquery with one partition per predicate. Filters are pushed down to the database."""
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return df.toDF(*map(str.lower, df.columns))

    def extract(
        self,
        query: str,
        airports: Sequence[Airport],
        *,
        time_column: str = "ts",
        lookback: timedelta = timedelta(0),
        chunk: timedelta = ONE_DAY,
    ) -> DataFrame:
        """Run the query for each airport's time window, partitioning the read into chunks of ``time_column``."""

        def read_window(params: QueryParameters) -> DataFrame:
            predicates = build_chunk_predicates(
                time_column, params["start_time"] + lookback, params["end_time"], chunk
            )
            df = self.read(f"({bind_parameters(query, params)}\n) windowed", predicates)
            return df.select(F.lit(params["airport"]).alias("airport_icao"), "*")

        return union_by_name(
            *map(read_window, _build_window_parameters(airports, lookback))
        ).coalesce(self.max_connections)


@dataclass(frozen=True)
class DatabaseSources(Sources):
    """Sources with some tables read over JDBC. ``tables`` maps each source name to its database and table name."""

    tables: Mapping[str, tuple[Database, str]]

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            return super().table(name)
        predicates = ["1 = 1"]
        if name in TIME_COLUMNS:
            predicates = build_chunk_predicates(
                TIME_COLUMNS[name], *self._period, ONE_DAY
            )
        database, db_table = self.tables[name]
        df = database.read(db_table, predicates).coalesce(database.max_connections)
        return df.select(
            *(
                F.col(column).cast(data_type)
                for column, data_type in parse_column_types(
                    SOURCE_SCHEMAS[name]
                ).items()
            )
        )

    @cached_property
    def _period(self) -> tuple[datetime, datetime]:
        airports = self.airports()
        return min(airport.start_time for airport in airports), max(
            airport.end_time for airport in airports
        )


def query_sources(
    sources: Sources,
    query: str,
    airports: Sequence[Airport],
    lookback: timedelta = timedelta(0),
    time_column: str = "ts",
) -> DataFrame:
    """Run the query in Spark for each airport's time window. The query must restrict ``time_column`` to that window.

    The parameters become the columns of a broadcast table that is joined to the query, so each source
    is scanned once for all airports. The overall time range is pushed down to that scan.
    """
    tables = {
        name: sources.table(name)
        for name in SOURCE_SCHEMAS
        if re.search(rf"\b{name}\b", query)
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    windows = _build_window_parameters(airports, lookback)
    params_df = create_local_dataframe(
        sources.spark,
        windows,
        "airport string, start_time timestamp_ntz, end_time timestamp_ntz",
    )
    correlated_query = _PARAMETER_PATTERN.sub(
        lambda match: f"parameters.{match[1]}" if match[1] else match[0], query
    )
    sql = f"""
        WITH {ctes}
        SELECT /*+ BROADCAST(parameters) */ parameters.airport AS airport_icao, found.*
        FROM {{parameters}} parameters, LATERAL ({correlated_query.replace("{", "{{").replace("}", "}}")}\n) found
    """
    earliest = min(window["start_time"] for window in windows)
    latest = max(window["end_time"] for window in windows)
    in_period = F.col(time_column).between(time_literal(earliest), time_literal(latest))
    return sources.spark.sql(sql, parameters=params_df, **tables).filter(in_period)


def _build_window_parameters(
    airports: Sequence[Airport], lookback: timedelta
) -> list[QueryParameters]:
    """Build query parameters per airport. With no airports, an inverted window yields the schema but no rows."""
    bounds = [
        (airport.airport_icao, airport.start_time - lookback, airport.end_time)
        for airport in airports
    ]
    return [
        {"airport": code, "start_time": start, "end_time": end}
        for code, start, end in bounds or [("", EPOCH + ONE_DAY, EPOCH)]
    ]
