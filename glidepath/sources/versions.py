"""Versioned outputs: each save creates a new version and retains the earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glidepath.sources.csv_files import csv_reader, csv_writer
from glidepath.sources.filesystem import Folder, make_timestamped_name
from glidepath.sources.stored import MissingOutputError

VERSION_METADATA_FILE = "version.json"


class VersionStore:
    """A directory of timestamped versions. Each version's metadata file is written last, as its commit marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def add(
        self,
        write: Callable[[Folder], None],
        metadata: Mapping[str, Any],
        name: str | None = None,
    ) -> str:
        """Call ``write`` on a new version's directory and return its name (see ``make_timestamped_name``)."""
        name = name or make_timestamped_name()
        folder = Folder(self.spark, self._folder.path_of(name))
        write(folder)
        folder.write_json(VERSION_METADATA_FILE, metadata)
        return name

    def names(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return [
            name
            for name in self._folder.names()
            if self._folder.has(f"{name}/{VERSION_METADATA_FILE}")
        ]

    def resolve(self, version: str | None = None) -> str:
        """Return ``version`` after checking that it exists, or the latest version's name by default."""
        matching = [name for name in self.names() if version in (None, name)]
        if not matching:
            raise MissingOutputError(
                f"{self._folder.path} has no version {version or 'yet'}"
            )
        return matching[-1]

    def folder(self, version: str | None = None) -> Folder:
        return Folder(self.spark, self._folder.path_of(self.resolve(version)))

    def record(self, version: str | None = None) -> dict[str, Any]:
        return self.folder(version).read_json(VERSION_METADATA_FILE)


class VersionedCsv(VersionStore):
    """A versioned CSV dataset that is never overwritten."""

    def save(self, df: DataFrame, name: str | None = None) -> str:
        return self.add(
            lambda folder: csv_writer(df).save(folder.path_of("rows")),
            {"schema": df.schema.jsonValue()},
            name,
        )

    def load(self, version: str | None = None) -> DataFrame:
        folder = self.folder(version)
        schema = StructType.fromJson(folder.read_json(VERSION_METADATA_FILE)["schema"])
        return csv_reader(self.spark).schema(schema).load(folder.path_of("rows"))
