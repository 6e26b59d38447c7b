"""Adapters for another team's runway classifier, supplied as a rules table or as saved fitted pipelines."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.operators.columns import add_null_columns, union_by_name
from glidepath.operators.joins import join_dimension
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.session import map_concurrently
from glidepath.sources.filesystem import Folder
from glidepath.sources.stored import MissingOutputError
from glidepath.sources.tables import collect_bounded
from glidepath.spec import PREDICTED_RUNWAY

# Saved rules are inlined as literals in their pipeline's SQL, so their number is capped.
MAX_SAVED_RULES = 100_000


class RunwayRuleClassifier(Transformer):
    """Rule-based runway classifier that uses the rule version configured for each airport.

    ``transform`` adds the predicted runway, or null where no rule matches. Any other transformer that
    adds this column to the feature rows, such as a loaded ``PipelineModel``, is a drop-in replacement.
    """

    INPUTS = (AIRPORT, "airport_configuration", "arrival_meter_fix")

    def __init__(self, rules: DataFrame, scope: Scope):
        super().__init__()
        airports = {airport.airport_icao: airport for airport in scope.airports}
        versions = Scope(scope.spark, list(airports.values())).settings(
            "arr_rwy_model_uri AS model_uri"
        )
        active_rules = rules.join(F.broadcast(versions), "model_uri")
        self._rules = active_rules.selectExpr(
            *self.INPUTS, f"runway AS {PREDICTED_RUNWAY}"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return join_dimension(dataset, self._rules, self.INPUTS)


class AirportClassifierRouter(Transformer):
    """Route each feature row by its airport's model URI. Airports without a URI get null predictions."""

    def __init__(self, uris: Mapping[str, str], models: Mapping[str, Transformer]):
        super().__init__()
        self._uris, self._models = uris, models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        unmatched = dataset.filter(
            ~F.col(AIRPORT).isin(list(self._uris)).eqNullSafe(True)
        )
        predictions = [add_null_columns(unmatched, {PREDICTED_RUNWAY: "string"})]
        for model_uri, model in self._models.items():
            subset = dataset.filter(
                F.col(AIRPORT).isin(
                    [code for code, uri in self._uris.items() if uri == model_uri]
                )
            )
            predictions.append(
                model.transform(subset).select(*dataset.columns, PREDICTED_RUNWAY)
            )
        return union_by_name(*predictions)


class ClassifierStore:
    """Store one ``PipelineModel`` per URI, in a subfolder named after the percent-encoded URI.

    Supports any fitted pipeline that preserves the runway features and adds ``predicted_arrival_runway``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def has(self, uri: str) -> bool:
        return self._folder.has(f"{quote(uri, safe='')}/metadata")

    def save(self, uri: str, model: Transformer) -> None:
        """Save a model under ``uri``. Versions are immutable, so this fails if the URI is already in use."""
        pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
        pipeline.save(self._folder.path_of(quote(uri, safe="")))

    def save_rules(self, rules: DataFrame, uris: Iterable[str] = ()) -> None:
        """Save each new version in a ``runway_model`` table. ``uris`` without rules get a model that predicts null."""
        rules_by_uri: dict[str, dict[str, dict[str, str]]] = {uri: {} for uri in uris}
        for rule in collect_bounded(rules, MAX_SAVED_RULES, "runway rules"):
            runway_by_fix = rules_by_uri.setdefault(rule.model_uri, {}).setdefault(
                rule.airport_configuration, {}
            )
            runway_by_fix[rule.arrival_meter_fix] = rule.runway

        def save_version(uri: str) -> None:
            # Use a binary literal so that rule text cannot be parsed as a SQL quote or placeholder.
            json_sql = f"string(X'{json.dumps(rules_by_uri[uri]).encode().hex()}')"
            lookup_sql = f"from_json({json_sql}, 'map<string, map<string, string>>')"
            runway_sql = f"{lookup_sql}[airport_configuration][arrival_meter_fix]"
            self.save(
                uri,
                SQLTransformer(
                    statement=f"SELECT *, {runway_sql} AS {PREDICTED_RUNWAY} FROM __THIS__"
                ),
            )

        map_concurrently(
            self._folder.spark,
            save_version,
            [uri for uri in rules_by_uri if not self.has(uri)],
        )

    def load(self, uri: str) -> PipelineModel:
        if not self.has(uri):
            raise MissingOutputError(
                f"{self._folder.path} holds no runway classifier {uri}"
            )
        return PipelineModel.load(self._folder.path_of(quote(uri, safe="")))

    def by_airport(self, uris: Mapping[str, str | None]) -> AirportClassifierRouter:
        uri_map = {code: uri for code, uri in uris.items() if uri is not None}
        models = map_concurrently(
            self._folder.spark,
            lambda uri: (uri, self.load(uri)),
            sorted(set(uri_map.values())),
        )
        return AirportClassifierRouter(uri_map, dict(models))
