"""Output locations and report logging for the jobs."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from glidepath.models.registry import ModelRegistry
from glidepath.plans.scope import AIRPORT, WINDOW, Scope
from glidepath.sources.filesystem import Folder
from glidepath.sources.schemas import EXTRACT_SCHEMAS
from glidepath.sources.scratch import resolve_output_folder
from glidepath.sources.stored import MissingOutputError, StoredTable
from glidepath.sources.versions import VersionedCsv

log = logging.getLogger("glidepath.report")


class Outputs:
    """Layout of an output directory. Defaults to a new directory in shared storage if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, path)

    def path_of(self, *segments: str) -> str:
        return posixpath.join(self.path, *segments)

    def extract(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, self.path_of("extracts", name), [AIRPORT, WINDOW], csv=True
        )

    def load_extract(self, name: str, scope: Scope) -> DataFrame:
        """Load a saved extract for the scope's windows. Raises if any window's partition is missing."""
        schema = f"{AIRPORT} string, {WINDOW} string, {EXTRACT_SCHEMAS[name]}"
        df = self.extract(name).read(scope.windows().parts, schema)
        return df if scope.by_window else df.drop(WINDOW)

    def extract_versions(self, name: str) -> VersionedCsv:
        return VersionedCsv(self.spark, self.path_of("versions", name))

    def table(self, name: str, keys: Sequence[str] = (AIRPORT,)) -> StoredTable:
        return StoredTable(self.spark, self.path_of("tables", name), keys)

    def training_batches(self) -> StoredTable:
        return self.table("training_batches", [AIRPORT, WINDOW])

    def report(self, name: str, keys: Sequence[str] = (AIRPORT,)) -> StoredTable:
        return StoredTable(self.spark, self.path_of("reports", name), keys, csv=True)

    def models(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path_of("models"))

    def save_class_lookup(self, lookup_df: DataFrame) -> None:
        lookup_df.write.parquet(self._class_lookup_path, mode="overwrite")

    def load_class_lookup(self) -> DataFrame:
        if not Folder(self.spark, self._class_lookup_path).has("_SUCCESS"):
            raise MissingOutputError(
                f"{self._class_lookup_path} is not completely stored"
            )
        return self.spark.read.schema("aircraft_type string, category string").parquet(
            self._class_lookup_path
        )

    @property
    def _class_lookup_path(self) -> str:
        return self.path_of("tables", "aircraft_class_lookup")


def log_report(title: str, report_df: DataFrame) -> None:
    """Collect and log an aggregate report. Expects a small, fixed number of rows per airport."""
    for row in sorted(report_df.collect(), key=str):
        fields = {
            name: round(value, 2) if isinstance(value, float) else value
            for name, value in row.asDict().items()
        }
        log.info(
            "%s: %s",
            title,
            " ".join(f"{name}={value}" for name, value in fields.items()),
        )
