"""Versioned model registry. Each training run adds a version; existing versions are never overwritten."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from glidepath.models.landing import LandingModel
from glidepath.models.training import FitResult
from glidepath.session import map_concurrently
from glidepath.settings import Airport
from glidepath.sources.filesystem import Folder
from glidepath.sources.stored import MissingOutputError
from glidepath.sources.versions import VersionStore

# Registry name for each airport's best model across all model types. Other models are named after their ``kind``.
SELECTED = "selected"


class ModelRegistry:
    """Stores models and their training metadata under ``<path>/<airport>/<name>/<version>``.

    All models from the same training run share a version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, icao: str, name: str) -> VersionStore:
        return VersionStore(
            self.spark, posixpath.join(self.path, quote(icao, safe=""), name)
        )

    def airports(self, name: str) -> list[str]:
        """List the airports that have a model with this name. Raises ``MissingOutputError`` if there are none."""
        all_icao_codes = map(unquote, Folder(self.spark, self.path).names())
        icao_codes = [
            icao for icao in all_icao_codes if self.versions(icao, name).names()
        ]
        if not icao_codes:
            raise MissingOutputError(f"{self.path} holds no {name} model")
        return icao_codes

    def save(
        self,
        airport: Airport,
        name: str,
        version: str,
        fit: FitResult,
        details: Mapping[str, Any],
    ) -> None:
        """Save a fitted model, merging ``details`` into its metadata."""
        regressor = fit.model.regressor
        spec = fit.model.encoder.spec
        metadata = {
            "airport": asdict(airport),
            "model": regressor.kind,
            "settings": asdict(regressor),
            "inputs": spec.names,
            "core_inputs": spec.core_names,
            "fitting_rows": fit.fitting_rows,
            "training_seconds": fit.seconds,
            "searched": bool(fit.trials),
            "chosen_by": fit.chosen_by,
            "trials": [
                {"model": trial.candidate.kind, **asdict(trial)} for trial in fit.trials
            ],
            **details,
        }
        self.versions(airport.airport_icao, name).add(
            fit.model.save_to, metadata, version
        )

    def load(self, icao: str, name: str, version: str | None = None) -> LandingModel:
        return LandingModel.load_from(self.versions(icao, name).folder(version))

    def load_all(
        self, icao_codes: Iterable[str], name: str, version: str | None = None
    ) -> dict[str, LandingModel]:
        """Load the given version of each airport's model, defaulting to its latest. Raises if any is missing."""
        return dict(
            map_concurrently(
                self.spark,
                lambda icao: (icao, self.load(icao, name, version)),
                icao_codes,
            )
        )
