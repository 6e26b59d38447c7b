"""Parquet table sinks for streaming micro-batches.

Rows are stored under the ID of the batch that wrote them. Spark retries an incomplete batch with
the same ID and input, and the retry overwrites those files, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glidepath.functions.columns import ColumnOrName, as_column
from glidepath.sources.filesystem import Folder
from glidepath.sources.tables import create_local_dataframe

BATCH = "micro_batch"
DAY = "day"


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


class DailyLog:
    """An append-only table partitioned by ``day``, so that a batch scans only the partitions it needs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._schema = schema.toNullable().add(BATCH, "long")
        self._partition_by = partition_by
        self._empty = create_local_dataframe(spark, [], self._schema.toDDL())

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.withColumn(BATCH, F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self._folder.path,
            mode="overwrite",
            partitionBy=[*self._partition_by, DAY, BATCH],
        )

    def append_unseen(self, df: DataFrame, batch_id: int, identity: str) -> None:
        """Append distinct rows not written by an earlier batch. Rows sharing an ``identity`` key must be identical."""
        distinct_df = df.distinct().persist()
        try:
            existing_df = self.days_of(distinct_df).filter(F.col(BATCH) < batch_id)
            new_df = distinct_df.join(existing_df, identity, "left_anti")
            self.append(new_df.hint("rebalance", *self._partition_by, DAY), batch_id)
        finally:
            distinct_df.unpersist()

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or only the rows written by ``batch_id`` if given."""
        return self._read(
            f"{DAY}=*" if batch_id is None else f"{DAY}=*/{BATCH}={batch_id}"
        )

    def days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days present in ``df``, without listing files in other partitions."""
        days = df.selectExpr(f"string({DAY})").distinct().collect()
        return self._read(*(f"{DAY}={day}" for (day,) in days))

    def _read(self, *patterns: str) -> DataFrame:
        partition_prefix = "".join(f"{name}=*/" for name in self._partition_by)
        paths = [
            path
            for pattern in patterns
            for path in self._folder.glob(partition_prefix + pattern)
        ]
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return (
            reader.parquet(*paths).select(*self._schema.names) if paths else self._empty
        )


class UpsertTable:
    """A merge-on-read table with one row per key, where ``merge`` combines rows that share a key.

    ``merge`` must preserve the columns and be commutative and associative.

    Each batch writes only its own changes, and reads merge the batches. To limit the number of
    batches read, every ``fan_in``-th batch compacts the preceding ones, and this repeats at each
    higher level. The number of times a row is rewritten is thus logarithmic in the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        first_id = self._first_held_by(batch_id)
        if first_id < batch_id:
            changes_df = changes_df.unionByName(self._batches(first_id, batch_id - 1))
        self._merge(changes_df).write.parquet(
            self._folder.path_of(f"{BATCH}-{batch_id}"), mode="overwrite"
        )

    def read(self) -> DataFrame:
        batch_ids = sorted(
            (int(name.removeprefix(f"{BATCH}-")) for name in self._folder.names()),
            reverse=True,
        )
        last_id = next(
            (
                batch_id
                for batch_id in batch_ids
                if self._folder.has(f"{BATCH}-{batch_id}/_SUCCESS")
            ),
            -1,
        )
        return self._merge(self._batches(0, last_id))

    def _batches(self, first_id: int, last_id: int) -> DataFrame:
        paths = (
            self._folder.path_of(f"{BATCH}-{batch_id}")
            for batch_id in self._holders(first_id, last_id)
        )
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def _holders(self, first_id: int, last_id: int) -> Iterator[int]:
        while last_id >= first_id:
            yield last_id
            last_id = self._first_held_by(last_id) - 1

    def _first_held_by(self, batch_id: int) -> int:
        num_batches = 1
        while (batch_id + 1) % (num_batches * self._fan_in) == 0:
            num_batches *= self._fan_in
        return batch_id + 1 - num_batches
