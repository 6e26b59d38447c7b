"""Runway plans: classifier feature matching, metered runway reliability and touchdown points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import bin_start, quoted
from glidepath.functions.geo import great_circle_km
from glidepath.functions.times import seconds_between
from glidepath.operators.asof import asof_join
from glidepath.operators.columns import add_suffix
from glidepath.operators.joins import join_dimension, lookup_join
from glidepath.operators.packed import PackedAsof
from glidepath.operators.quantiles import exact_quantiles
from glidepath.plans.flights import get_first_landing_reports
from glidepath.plans.guards import with_failed_fields
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.spec import METERED_RUNWAY, TRACK_SPEC

FEATURE_SUFFIX = "_arr_rwy"
OWN_LOOKAHEAD = "lookahead" + FEATURE_SUFFIX
MATCHED_LOOKAHEAD = "matched_lookahead"
TRACK_POINT = ("last_tfm_position_latitude", "last_tfm_position_longitude")


class FeaturesByLookahead:
    """As-of lookup of classifier rows by lookahead (seconds to the expected landing), as they have no timestamp."""

    KEYS = (AIRPORT, "gufi")

    def __init__(self, features: DataFrame):
        candidates = add_suffix(features, FEATURE_SUFFIX, self.KEYS).withColumnRenamed(
            OWN_LOOKAHEAD, MATCHED_LOOKAHEAD
        )
        self._asof = PackedAsof(
            candidates, self.KEYS, MATCHED_LOOKAHEAD, "record_id" + FEATURE_SUFFIX
        )
        self.packs = self._asof.packs

    def match(self, df: DataFrame, estimate_col: str, tolerance: float) -> DataFrame:
        """Add features by a forward as-of match on lookahead. ``df`` must already be joined to ``packs``."""
        return self.match_lookahead(df, seconds_between("ts", estimate_col), tolerance)

    def match_lookahead(
        self, df: DataFrame, lookahead: Column, tolerance: float
    ) -> DataFrame:
        """Add features as in ``match``, using a precomputed lookahead in seconds."""
        return self._asof.next_within(
            df.withColumn(OWN_LOOKAHEAD, lookahead), OWN_LOOKAHEAD, tolerance
        )


def compute_runway_probabilities(
    metering: DataFrame, landings: DataFrame, scope: Scope, bin_seconds: int
) -> DataFrame:
    """Compute the probability of each actual runway, given the metered runway and the time-to-landing bin."""
    keys = scope.flight_keys
    landed = _filter_known_runways(
        get_first_landing_reports(landings, scope), "arrival_runway_actual", scope
    )
    metered = _filter_known_runways(metering, "arrival_runway", scope)
    actuals = landed.select(
        *keys, "arrival_runway_actual_time", "arrival_runway_actual"
    )
    counts = (
        lookup_join(metered, actuals, keys, spread_by="ts")
        .filter("ts <= arrival_runway_actual_time")
        .withColumn(
            "bin_lower",
            bin_start(seconds_between("ts", "arrival_runway_actual_time"), bin_seconds),
        )
        .groupBy(*scope.keys, "bin_lower", "arrival_runway", "arrival_runway_actual")
        .agg(F.expr("count(*) AS message_count"))
    )
    window_spec = Window.partitionBy(*scope.keys, "bin_lower", "arrival_runway")
    return counts.withColumn(
        "probability", F.col("message_count") / F.sum("message_count").over(window_spec)
    )


def touchdown_points(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median landing position for each runway from the flight table."""
    landings = flights.selectExpr(
        *map(quoted, keys),
        "arrival_runway_actual_via_surveillance AS runway",
        "position_latitude_at_landing AS latitude",
        "position_longitude_at_landing AS longitude",
    )
    medians = {
        "median_latitude": ("latitude", 0.5),
        "median_longitude": ("longitude", 0.5),
    }
    return exact_quantiles(
        landings.dropna(), [*keys, "runway"], medians, count_as="flight_count"
    )


def compute_runway_distances(
    tracks: DataFrame, metering: DataFrame, points: DataFrame, scope: Scope
) -> DataFrame:
    """Compute each track update's distance to the ``touchdown_points`` position of the runway metered at that time."""
    keys = scope.flight_keys
    update_cols = [*scope.keys, "record_id", "gufi", "ts"]
    metered = metering.selectExpr(
        *keys,
        "ts AS metered_at",
        "record_id AS metering_id",
        f"arrival_runway AS {METERED_RUNWAY}",
    )
    with_runway = asof_join(
        tracks.select(*update_cols, *TRACK_POINT),
        metered,
        keys,
        "ts",
        "metered_at",
        tie_break="metering_id",
    )
    with_touchdown = join_dimension(
        with_runway,
        points.withColumnRenamed("runway", METERED_RUNWAY),
        [*scope.keys, METERED_RUNWAY],
    )
    validated = with_failed_fields(
        with_touchdown, TRACK_SPEC.restricted_to(TRACK_POINT)
    )
    distance = F.when(
        F.col("is_valid"),
        great_circle_km(TRACK_POINT, ("median_latitude", "median_longitude")),
    )
    return validated.select(*update_cols, METERED_RUNWAY, distance.alias("distance_km"))


def _filter_known_runways(df: DataFrame, runway: str, scope: Scope) -> DataFrame:
    return (
        scope.attach(df, "known_runways")
        .filter(f"array_contains(known_runways, {runway})")
        .drop("known_runways")
    )
