"""Queries that align feeds in time: time grids, merged estimates and as-of joins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from glidepath.jobs.outputs import log_report
from glidepath.operators.asof import asof_join
from glidepath.operators.audits import compute_column_coverage, count_non_null
from glidepath.operators.columns import add_suffix, select_existing_columns
from glidepath.operators.joins import lookup_join
from glidepath.plans import extracts, snapshots
from glidepath.plans.estimates import build_estimate_timeline
from glidepath.plans.run import Run
from glidepath.plans.runways import MATCHED_LOOKAHEAD, FeaturesByLookahead
from glidepath.plans.scope import AIRPORT
from glidepath.settings import DEFAULTS, Parameters
from glidepath.sources.scratch import materialize
from glidepath.sources.tables import Sources

MESSAGE = ("record_id", "gufi", "ts")


def flight_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-second time grid for each flight, from take-off to just after landing."""
    run = Run.open(spark, data_dir)
    return snapshots.build_flight_grid(run.flights, run.parameters.step_seconds).select(
        AIRPORT, "gufi", "ts", "step_no"
    )


def best_estimate_timeline(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Merge flow and metering estimates into one timeline per flight, using the two configured priority orders."""
    run = Run.open(spark, data_dir, parameters=parameters)
    feeds = map(run.extract, ("flow_estimates", "metering_feed", "first_tracked"))
    return build_estimate_timeline(*feeds, run.scope.flight_keys, parameters)


def asof_latest_metering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight message to the latest metering message at or before its timestamp."""
    sources = Sources(spark, data_dir)
    messages_df = sources.table("flight_messages").select(*MESSAGE)
    return asof_join(
        messages_df,
        _load_metering(sources),
        ["gufi"],
        "ts",
        "ts_tbfm",
        tie_break="record_id_tbfm",
    )


def asof_next_metering(
    spark: SparkSession, data_dir: str, within_seconds: float = 120
) -> DataFrame:
    """Join each track update to the next metering message within ``within_seconds``, if any."""
    sources = Sources(spark, data_dir)
    return asof_join(
        sources.table("track_messages").select(*MESSAGE),
        _load_metering(sources),
        ["gufi"],
        "ts",
        "ts_tbfm",
        tie_break="record_id_tbfm",
        direction="forward",
        allow_exact=False,
        tolerance=within_seconds,
    )


def asof_nearest_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each metering message to the flight's track update nearest in time, in either direction."""
    sources = Sources(spark, data_dir)
    metering_df = sources.table("metering_messages").select(*MESSAGE)
    tracks_df = sources.table("track_messages").withColumnsRenamed(
        {"record_id": "record_id_track", "ts": "ts_track"}
    )
    return asof_join(
        metering_df,
        tracks_df,
        ["gufi"],
        "ts",
        "ts_track",
        tie_break="record_id_track",
        direction="nearest",
    )


def asof_lookahead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message's estimate to the runway classifier's features by lookahead, and log the match rate."""
    sources = Sources(spark, data_dir)
    messages_df = sources.table("flight_messages").selectExpr(
        *MESSAGE,
        f"{extracts.DESTINATION} AS {AIRPORT}",
        "arrival_runway_estimated_time AS estimate",
    )
    features_df = sources.table("runway_features").select(
        AIRPORT,
        "gufi",
        "lookahead",
        "record_id",
        "airport_configuration",
        "arrival_meter_fix",
    )
    feature_lookup = FeaturesByLookahead(features_df)
    joined_df = lookup_join(
        messages_df, feature_lookup.packs, feature_lookup.KEYS, "left", spread_by="ts"
    )
    matched_df = feature_lookup.match(
        joined_df, "estimate", DEFAULTS.runway_match_seconds
    ).drop(AIRPORT, "estimate")
    matched_df = materialize(
        select_existing_columns(matched_df, [*MESSAGE, *matched_df.columns]),
        "lookahead-matches",
    )
    log_report("runway features", count_non_null(matched_df, MATCHED_LOOKAHEAD))
    return matched_df


def grid_track_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's last known position, and its age, at every grid timestamp."""
    run = Run.open(spark, data_dir)
    return snapshots.get_positions_at_instants(
        run.flights, run.extract("track_feed"), run.scope, run.parameters
    )


def snapshots_without_runway_model(
    spark: SparkSession, data_dir: str, stand_in: str = "metered"
) -> DataFrame:
    """Build snapshots without the classifier: ``stand_in`` is ``metered``, ``null`` or ``null_probabilities``."""
    run = Run.open(
        spark, data_dir, parameters=replace(DEFAULTS, runway_source=stand_in)
    )
    return run.snapshot_table().drop("train_sample")


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate and the number of flights covered for each time-varying input."""
    run = Run.open(spark, data_dir)
    snapshots_df = run.snapshot_table()
    input_columns = [
        name
        for name in snapshots_df.columns
        if name in run.parameters.spec.names and name != "ts"
    ]
    return compute_column_coverage(
        snapshots_df, [AIRPORT], "gufi", input_columns
    ).withColumnRenamed("entities_reached", "flights_reached")


def configuration_at_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landing to its airport's runway configuration and weather bulletin as of the landing time."""
    run = Run.open(spark, data_dir)
    landings_df = run.extract("surveillance_landings").drop(
        "distance_from_runway", "points_on_runway"
    )
    bulletins_df = extracts.airport_configs(
        run.sources.table("airport_bulletins"), run.scope
    )
    bulletins_df = bulletins_df.withColumnsRenamed(
        {"record_id": "bulletin_record_id", "ts": "bulletin_ts"}
    )
    return asof_join(
        landings_df,
        bulletins_df,
        [AIRPORT],
        "arrival_runway_actual_time",
        "bulletin_ts",
        tie_break="bulletin_record_id",
    )


def _load_metering(sources: Sources) -> DataFrame:
    return add_suffix(
        extracts.drop_replays(sources.table("metering_messages")),
        snapshots.METERING_SUFFIX,
        ["gufi"],
    )
