"""Source table readers, and conversions between small DataFrames and Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glidepath.settings import Airport
from glidepath.sources.csv_files import csv_reader
from glidepath.sources.filesystem import Folder
from glidepath.sources.schemas import SOURCE_SCHEMAS

MAX_AIRPORTS_PER_RUN = 10_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so using it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising instead of truncating if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


@dataclass(frozen=True)
class Sources:
    """Reads each source table from a file or directory named ``<name>.parquet``, falling back to ``<name>.csv``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        folder = Folder(self.spark, self.data_dir)
        schema = SOURCE_SCHEMAS[name]
        if not folder.has(f"{name}.parquet") and folder.has(f"{name}.csv"):
            return (
                csv_reader(self.spark)
                .schema(schema)
                .load(folder.path_of(f"{name}.csv"))
            )
        return self.spark.read.schema(schema).parquet(folder.path_of(f"{name}.parquet"))

    def airports(self, icao_codes: Sequence[str] | None = None) -> list[Airport]:
        """Return the run settings for the given airports, or for all airports by default."""
        airports_df = self.table("airports")
        if icao_codes is not None:
            airports_df = airports_df.where(
                F.col("airport_icao").isin(list(icao_codes))
            )
        rows = collect_bounded(
            airports_df, MAX_AIRPORTS_PER_RUN, "airports; divide them over several runs"
        )
        airports_by_code = {row.airport_icao: Airport.from_row(row) for row in rows}
        unknown_codes = sorted(set(icao_codes or ()) - set(airports_by_code))
        if unknown_codes:
            raise ValueError(f"unknown airport: {', '.join(unknown_codes)}")
        return [airports_by_code[code] for code in sorted(airports_by_code)]
