"""Partitioned output tables with per-partition overwrite and a commit log that hides partial writes."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterable, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glidepath.session import map_concurrently, enable_concurrent_writers
from glidepath.sources.csv_files import csv_reader, csv_writer
from glidepath.sources.filesystem import Folder, make_timestamped_name

WriteMetadata = dict[str, Any]

# Parquet v2 delta-encodes timestamps, so a flight's evenly spaced timestamps take very little space.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# The characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class MissingOutputError(FileNotFoundError):
    """Raised when a required output does not exist or was only partially written."""


class StoredTable:
    """A Parquet or CSV table in Spark's ``key=value`` layout, written by dynamic partition overwrite.

    A *part* is one partition, identified by its key values joined with ``/``. Spark writes no
    per-partition success marker, and nothing for an empty partition, so each write logs in ``_parts``
    which partitions it invalidated and which it committed. Readers and resumed runs rely on this log.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], *, csv: bool = False
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.csv = csv
        self._table = Folder(spark, path)
        self._notes = Folder(spark, posixpath.join(path, "_parts"))

    def replace(
        self,
        df: DataFrame,
        parts: Iterable[str],
        *,
        order: Sequence[str] = (),
        tag: Any = None,
    ) -> None:
        """Overwrite only the partitions in ``parts`` with ``df``. Every row must belong to one of them.

        Each file is sorted by ``order``. ``tag`` is any JSON value describing how the data was produced.
        Partitions that are now empty are overwritten too, so reading the table directly returns no stale rows.
        """
        parts = sorted(set(parts))
        self.withdraw(parts)
        old_files = (
            {part: self._folder_of(part).names() for part in parts}
            if self._table.names()
            else {}
        )
        max_writers = enable_concurrent_writers(df.sparkSession)
        for batch_df in (
            self._in_order(df, parts, order, max_writers) if order else [df]
        ):
            self._writer(batch_df).partitionBy(*self.keys).save(
                self.path, partitionOverwriteMode="dynamic"
            )
        # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
        stale_parts = [
            part
            for part, files in old_files.items()
            if files and files == self._folder_of(part).names()
        ]
        empty_df = df.drop(*self.keys).limit(0)
        map_concurrently(
            self.spark,
            lambda part: self._writer(empty_df).save(self._folder_of(part).path),
            stale_parts,
        )
        self._note(parts, tag=tag, schema=df.schema.jsonValue())

    def withdraw(self, parts: Iterable[str]) -> None:
        """Invalidate partitions until they are rewritten."""
        committed_parts = sorted(self._standing(set(parts)))
        if committed_parts:
            self._note(committed_parts, withdrawn=True)

    def tags(self) -> dict[str, Any]:
        """Return the tag of each committed partition."""
        return {part: commit["tag"] for part, commit in self._standing().items()}

    def complete_parts(self, tag: Any = None) -> set[str]:
        """Return the committed partitions, optionally filtered by ``tag``."""
        return {
            part for part, part_tag in self.tags().items() if tag in (None, part_tag)
        }

    def read(
        self, parts: Collection[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read ``parts`` (default: all committed partitions) using ``schema`` (default: the stored schema).

        The directories of other partitions are not listed.
        """
        commits = self._standing(parts)
        missing = sorted(set(parts or ()) - commits.keys())
        if missing or not (commits or self._notes.names()):
            raise MissingOutputError(
                f"{self.path} is not completely stored for: {', '.join(missing) or 'any part'}"
            )
        entries = [commits[part] for part in sorted(commits)] or [
            self._notes.read_json(self._notes.names()[0])
        ]
        read_schema = StructType.fromDDL(schema) if schema else _merge_schemas(entries)
        paths = [
            self._table.path_of(name)
            for name in map(self._folder_name, sorted(commits))
            if self._table.has(name)
        ]
        reader = (
            csv_reader(self.spark) if self.csv else self.spark.read.format("parquet")
        )
        return (
            reader.schema(read_schema)
            .load(paths, basePath=self.path)
            .select(*read_schema.names)
        )

    def _in_order(
        self, df: DataFrame, parts: list[str], order: Sequence[str], max_writers: int
    ) -> list[DataFrame]:
        """Return sorted batches of under ``max_writers`` partitions; at that limit Spark re-sorts by the keys only."""
        batches = [df]
        if 0 < max_writers <= len(parts):
            part_col = F.concat_ws("/", *self.keys)
            batches = [
                df.filter(part_col.isin(*batch_parts))
                for batch_parts in batched(parts, max(max_writers - 1, 1))
            ]
        return [
            batch_df.sortWithinPartitions(*self.keys, *order) for batch_df in batches
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            csv_writer(df)
            if self.csv
            else df.write.format("parquet").options(**COMPACT_PARQUET_OPTIONS)
        ).mode("overwrite")

    def _folder_name(self, part: str) -> str:
        values = part.rsplit("/", len(self.keys) - 1)
        escaped = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in values
        )
        return "/".join(
            f"{key}={value}" for key, value in zip(self.keys, escaped, strict=True)
        )

    def _folder_of(self, part: str) -> Folder:
        return Folder(self.spark, self._table.path_of(self._folder_name(part)))

    def _note(self, parts: list[str], **metadata: Any) -> None:
        sequence_number = len(self._notes.names())
        self._notes.write_json(
            f"{sequence_number:08d}-{make_timestamped_name()}.json",
            {"parts": parts, **metadata},
        )

    def _standing(
        self, parts: Collection[str] | None = None
    ) -> dict[str, WriteMetadata]:
        """Return each committed partition's log entry, scanning newest first until all ``parts`` are found."""
        latest_entries: dict[str, WriteMetadata] = {}
        for name in reversed(self._notes.names()):
            if parts is not None and latest_entries.keys() >= set(parts):
                break
            entry = self._notes.read_json(name)
            latest_entries = dict.fromkeys(entry["parts"], entry) | latest_entries
        selected_parts = (
            latest_entries.keys() if parts is None else latest_entries.keys() & parts
        )
        return {
            part: latest_entries[part]
            for part in selected_parts
            if not latest_entries[part].get("withdrawn")
        }


def _merge_schemas(entries: Iterable[WriteMetadata]) -> StructType:
    """Merge the log entries' schemas by column name. Columns missing from a partition are read as null."""
    fields = {
        field["name"]: field for entry in entries for field in entry["schema"]["fields"]
    }
    return StructType.fromJson({"type": "struct", "fields": list(fields.values())})
