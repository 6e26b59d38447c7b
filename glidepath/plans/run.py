"""Pipeline orchestration: the table dependencies for one set of sources, airports and parameters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.operators.columns import select_existing_columns, union_by_name
from glidepath.operators.joins import lookup_join
from glidepath.operators.skew import SkewProfile
from glidepath.plans import extracts, snapshots
from glidepath.plans.aircraft import class_lookup
from glidepath.plans.classifiers import RunwayRuleClassifier, ClassifierStore
from glidepath.plans.flights import flight_attrition, build_flight_table
from glidepath.plans.runways import FEATURE_SUFFIX, FeaturesByLookahead
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.session import run_concurrently
from glidepath.settings import DEFAULTS, Parameters
from glidepath.sources.scratch import materialize
from glidepath.sources.tables import Sources
from glidepath.spec import ESTIMATE, LABEL, PREDICTED_RUNWAY, TRACK_SPEC

FLIGHT_EXTRACTS = (
    "flight_summary",
    "surveillance_landings",
    "landing_position",
    "first_tracked",
)


@dataclass(frozen=True)
class Run:
    """Builds the query plan for each table in the pipeline, from the sources to the training table.

    Extracts are computed from the sources unless ``saved_extract`` is given to load them by name. Each
    airport uses the runway classifier version in its settings, loaded from the ``runway_model`` table
    or from ``parameters.classifier_dir``. Setting ``runway_classifier`` overrides this for all airports.
    """

    sources: Sources
    scope: Scope
    parameters: Parameters = DEFAULTS
    saved_extract: Callable[[str, Scope], DataFrame] | None = None
    runway_classifier: Transformer | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data: str | Sources,
        airports: Sequence[str] | None = None,
        parameters: Parameters = DEFAULTS,
    ) -> Run:
        """Create a run for the given ICAO airport codes, defaulting to all configured airports."""
        sources = data if isinstance(data, Sources) else Sources(spark, data)
        settings = [
            parameters.applied_to(airport) for airport in sources.airports(airports)
        ]
        return cls(sources, Scope(spark, settings), parameters)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def over(self, scope: Scope) -> Run:
        return replace(self, scope=scope)

    def extract(self, name: str, skew: SkewProfile | None = None) -> DataFrame:
        """Load or compute one of the engineering job's seven input extracts."""
        if self.saved_extract:
            return self.saved_extract(name, self.scope)
        table = self.sources.table
        scope = self.scope
        lookback = self.parameters.lookback_hours
        match name:
            case "metering_feed":
                return extracts.metering_feed(
                    table("metering_messages"),
                    self.destinations(),
                    scope,
                    lookback,
                    skew,
                )
            case "track_feed":
                return extracts.track_feed(
                    table("track_messages"), self.destinations(), scope, lookback
                )
            case "flow_estimates":
                return extracts.flow_estimates(
                    table("flight_messages"), scope, lookback
                )
            case "flight_summary":
                return extracts.flight_summary(table("flight_summaries"), scope)
            case "first_tracked":
                return extracts.first_tracked(table("flight_messages"), scope, lookback)
            case "surveillance_landings":
                return extracts.surveillance_landings(table("runway_landings"), scope)
            case "landing_position":
                return self._landing_position(
                    extracts.extract_reported_landings(table("flight_messages"), scope)
                )
        raise ValueError(f"unknown extract: {name}")

    def destinations(self) -> DataFrame:
        return extracts.destinations(self.sources.table("flight_summaries"), self.scope)

    @cached_property
    def flights(self) -> DataFrame:
        """The flight table, materialized once because downstream plans read it several times."""
        return materialize(
            build_flight_table(*self._flight_extracts, self.scope, self.parameters),
            "flights",
        )

    def flight_attrition(self) -> DataFrame:
        summaries, landings, positions, _ = self._flight_extracts
        return flight_attrition(
            summaries, landings, positions, self.scope, self.parameters
        )

    def class_lookup(self) -> DataFrame:
        return class_lookup(self.sources.table("aircraft_classes"))

    def runway_models(self) -> dict[str, str | None]:
        """Map each airport to the runway classifier version used in this run, or ``None`` if there is none."""
        if self.parameters.runway_source != "model":
            return dict.fromkeys(self.scope.codes)
        if self.runway_classifier:
            return dict.fromkeys(self.scope.codes, self.runway_classifier.uid)
        return self.scope.model_uris

    def scored_runway_features(self) -> DataFrame:
        return self._classifier.transform(self.sources.table("runway_features"))

    def own_runway_features(self) -> DataFrame:
        """Semi-join the classifier's inputs to this run's flights, as they have no timestamp to filter on."""
        keys = FeaturesByLookahead.KEYS
        features = self.sources.table("runway_features").filter(
            F.col(AIRPORT).isin(self.scope.codes)
        )
        return lookup_join(
            features,
            self.flights.select(*keys),
            keys,
            "left_semi",
            spread_by="record_id",
        )

    def known_at_instants(
        self, span: snapshots.Span, extras: DataFrame | None = None
    ) -> DataFrame:
        flow, metering, tracks = self._feeds
        return snapshots.known_at_instants(
            self.flights,
            flow,
            metering,
            self.scope,
            self.parameters,
            span,
            tracks,
            extras,
            self._hot_flights,
        )

    def instants(self, span: snapshots.Span) -> DataFrame:
        """Build snapshots with all available columns for each timestamp in the flights' spans."""
        parameters = self.parameters
        runway_predictions, _ = run_concurrently(
            self.spark, self._runway_predictions, lambda: self._feeds
        )
        df = snapshots.with_sample_flag(
            self.known_at_instants(
                span, runway_predictions and runway_predictions.packs
            ),
            parameters,
        )
        if runway_predictions:
            df = runway_predictions.match_lookahead(
                df, F.col(ESTIMATE), parameters.runway_match_seconds
            )
            df = df.withColumnRenamed(
                PREDICTED_RUNWAY + FEATURE_SUFFIX, PREDICTED_RUNWAY
            )
        elif parameters.runway_source != "model":
            df = snapshots.with_fallback_runway(
                df, self.scope, parameters.runway_source
            )
        if any(
            name.startswith(snapshots.NEIGHBOUR_PREFIX)
            for name in parameters.spec.names
        ):
            df = snapshots.with_neighbour_counts(
                df, self.neighbour_counts(), self.scope, parameters.step_seconds
            )
        return df

    def neighbour_counts(self) -> DataFrame:
        aligned_snapshots = self.known_at_instants(
            snapshots.clock_span(self.parameters.step_seconds)
        )
        return snapshots.neighbour_counts(aligned_snapshots, self.scope)

    def snapshot_table(self, *extra_columns: str) -> DataFrame:
        airborne_snapshots = self.instants(
            snapshots.airborne_span(self.parameters.step_seconds)
        )
        return select_existing_columns(
            airborne_snapshots,
            [*self._snapshot_columns(), "train_sample", *extra_columns],
        )

    def training_table(self) -> DataFrame:
        labelled = self.instants(snapshots.tracked_span(self.parameters.step_seconds))
        static_cols = [name for name in self.flights.columns if name != "split"]
        return select_existing_columns(
            labelled,
            [*self._snapshot_columns(), *static_cols, LABEL, "split", "train_sample"],
        )

    def _runway_predictions(self) -> FeaturesByLookahead | None:
        """Score the runway features before joining, as there are far fewer feature rows than snapshots."""
        if (
            self.parameters.runway_source != "model"
            or PREDICTED_RUNWAY not in self.parameters.spec.names
        ):
            return None
        scored = self._classifier.transform(
            materialize(self.own_runway_features(), "runway-features")
        )
        return FeaturesByLookahead(
            scored.select(AIRPORT, "gufi", "lookahead", "record_id", PREDICTED_RUNWAY)
        )

    def _snapshot_columns(self) -> list[str]:
        time_varying_cols = [
            name
            for name in self.parameters.spec.names
            if name not in self.flights.columns
        ]
        return [
            *self.scope.flight_keys,
            "ts",
            *time_varying_cols,
            *snapshots.probability_columns(self.scope),
        ]

    def _landing_position(self, landings: DataFrame) -> DataFrame:
        reports = self.sources.table("position_reports")
        band_seconds = self.parameters.landing_band_seconds
        return extracts.landing_position(landings, reports, self.scope, band_seconds)

    @property
    def _uses_tracks(self) -> bool:
        return not set(TRACK_SPEC.names).isdisjoint(self.parameters.spec.names)

    @cached_property
    def _classifier(self) -> Transformer:
        if self.runway_classifier:
            return self.runway_classifier
        if self.parameters.classifier_dir:
            return ClassifierStore(
                self.spark, self.parameters.classifier_dir
            ).by_airport(self.scope.model_uris)
        return RunwayRuleClassifier(self.sources.table("runway_model"), self.scope)

    @cached_property
    def _feeds(self) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """The flow, metering and track feeds. The track feed is ``None`` unless the spec uses it."""
        tracks = self.extract("track_feed") if self._uses_tracks else None
        return (
            self.extract("flow_estimates"),
            self.extract("metering_feed", self._hot_flights),
            tracks,
        )

    @cached_property
    def _hot_flights(self) -> SkewProfile:
        """The skew profile of the feeds' flight ids, computed once and shared by all message joins."""
        source_tables = {
            "flow_estimates": "flight_messages",
            "metering_feed": "metering_messages",
        }
        if self._uses_tracks:
            source_tables["track_feed"] = "track_messages"
        in_period = self.scope.in_period("ts", self.parameters.lookback_hours)
        feeds = (
            map(self.extract, source_tables)
            if self.saved_extract
            else map(self.sources.table, source_tables.values())
        )
        return SkewProfile(
            union_by_name(*(feed.filter(in_period).select("gufi") for feed in feeds)),
            ["gufi"],
        )

    @cached_property
    def _flight_extracts(self) -> list[DataFrame]:
        """The ``FLIGHT_EXTRACTS``, materialized because they are small (about one row per flight) and reused."""
        if self.saved_extract:
            return [self.extract(name) for name in FLIGHT_EXTRACTS]

        def build_message_extracts() -> list[DataFrame]:
            messages = self.sources.table("flight_messages")
            lookback = self.parameters.lookback_hours
            milestones = materialize(
                extracts.extract_milestones(messages, self.scope, lookback),
                "milestones",
            )
            is_landing = F.isnotnull("arrival_runway_actual_time")
            positions = self._landing_position(
                milestones.filter(is_landing).drop("time_first_tracked")
            )
            first_tracked = milestones.filter(~is_landing).select(
                *self.scope.flight_keys, "time_first_tracked"
            )
            return [materialize(positions, "landing_position"), first_tracked]

        summaries, landings, message_extracts = run_concurrently(
            self.spark,
            lambda: materialize(self.extract("flight_summary"), "flight_summary"),
            lambda: materialize(
                self.extract("surveillance_landings"), "surveillance_landings"
            ),
            build_message_extracts,
        )
        return [summaries, landings, *message_extracts]
