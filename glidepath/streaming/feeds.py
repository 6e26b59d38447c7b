"""Streaming sources: live feeds from an input directory, or replays of the source tables."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, quoted
from glidepath.session import enable_concurrent_writers
from glidepath.sources.schemas import SOURCE_SCHEMAS
from glidepath.sources.scratch import temporary_folder
from glidepath.sources.tables import Sources
from glidepath.spec import InputSpec

DEFAULT_REPLAY_BATCHES = 3
FILES_PER_MICRO_BATCH = 1_000

# Takes a source table name and returns its feed as a streaming DataFrame.
FeedReader = Callable[[str], DataFrame]


def read_live_feeds(
    spark: SparkSession, input_dir: str, files_per_trigger: int = FILES_PER_MICRO_BATCH
) -> FeedReader:
    """Return a reader for feeds that arrive as Parquet files under ``<input_dir>/<table name>``."""
    return lambda name: _read_parquet_stream(
        spark, posixpath.join(input_dir, name), SOURCE_SCHEMAS[name], files_per_trigger
    )


def read_live_snapshots(
    spark: SparkSession, input_dir: str, spec: InputSpec
) -> DataFrame:
    """Stream per-flight model inputs from Parquet files under ``<input_dir>/snapshots``."""
    inputs_ddl = ", ".join(f"{quoted(item.name)} {item.type}" for item in spec.inputs)
    schema = f"airport_icao string, gufi string, {inputs_ddl}"
    return _read_parquet_stream(
        spark, posixpath.join(input_dir, "snapshots"), schema, FILES_PER_MICRO_BATCH
    )


def replay_feeds(
    sources: Sources, deliveries: int = DEFAULT_REPLAY_BATCHES
) -> FeedReader:
    return lambda name: replay_as_stream(sources.table(name), ["record_id"], deliveries)


def replay_as_stream(
    df: DataFrame,
    identity: Sequence[ColumnOrName],
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the rows of ``df``, unchanged, as a stream of several micro-batches.

    Rows are hash-partitioned on the ``identity`` columns, so most arrive out of order. This is
    deliberate: it exercises the worst case for a streaming job.
    """
    spark = df.sparkSession
    replay_dir = temporary_folder(spark, "replay")
    bucketed_df = df.withColumn("delivery", F.pmod(F.xxhash64(*identity), deliveries))
    enable_concurrent_writers(spark)
    bucketed_df.write.parquet(replay_dir, mode="append", partitionBy="delivery")
    num_files = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    return _read_parquet_stream(
        spark, replay_dir, df.schema.toDDL(), max(math.ceil(num_files / deliveries), 1)
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_trigger
    )
    return reader.parquet(path)
