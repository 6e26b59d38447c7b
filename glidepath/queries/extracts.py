"""Raw extracts for all configured airports, with time window chunking and batching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from glidepath.plans import extracts
from glidepath.plans.batches import assign_messages_to_batches
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT
from glidepath.settings import DEFAULTS
from glidepath.sources.database import query_sources, load_query
from glidepath.sources.tables import Sources


def extract_metering_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each airport's arrival-metering updates, excluding replayed messages."""
    return Run.open(spark, data_dir).extract("metering_feed")


def extract_track_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract en-route track updates for each airport's inbound flights."""
    return Run.open(spark, data_dir).extract("track_feed")


def extract_flow_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the traffic-flow system's landing estimates for each airport."""
    return Run.open(spark, data_dir).extract("flow_estimates")


def extract_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each airport's landed flights, with take-off delays and the best available stands and runways."""
    return Run.open(spark, data_dir).extract("flight_summary")


def extract_first_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the time each inbound flight was first tracked with a position."""
    return Run.open(spark, data_dir).extract("first_tracked")


def extract_surveillance_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ground-truth landing times and runways detected by surveillance."""
    return Run.open(spark, data_dir).extract("surveillance_landings")


def extract_landing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position report closest to each flight's reported landing time."""
    return Run.open(spark, data_dir).extract("landing_position")


def extract_first_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each flight's first published gate times that are later than their message timestamps."""
    run = Run.open(spark, data_dir)
    return extracts.first_schedule(run.sources.table("flight_messages"), run.scope)


def extract_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract route messages for each airport's inbound flights, numbered chronologically per flight."""
    run = Run.open(spark, data_dir)
    return extracts.route_history(run.sources.table("flight_messages"), run.scope)


def extract_airport_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each airport's runway and weather bulletins, ordered by effective time."""
    run = Run.open(spark, data_dir)
    bulletins = extracts.airport_configs(
        run.sources.table("airport_bulletins"), run.scope
    )
    return bulletins.orderBy(AIRPORT, "ts", "record_id")


def extract_with_stored_query(
    spark: SparkSession, data_dir: str, name: str = "metering_feed"
) -> DataFrame:
    """Run an extract's stored SQL against the source tables, with each airport and its time window as parameters."""
    sources = Sources(spark, data_dir)
    return query_sources(
        sources, load_query(name), sources.airports(), DEFAULTS.lookback
    )


def extract_in_day_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    airports: Sequence[str] | None = None,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    chunk_days: int = 1,
    lookback_hours: int = DEFAULTS.lookback_hours,
) -> DataFrame:
    """Extract first-tracked times per chunk of the given time window, which defaults to each airport's own."""
    run = Run.open(
        spark,
        data_dir,
        airports,
        replace(DEFAULTS, start_time=start_time, end_time=end_time),
    )
    return extracts.first_tracked_by_chunk(
        run.sources.table("flight_messages"), run.scope, lookback_hours, chunk_days
    )


def assign_batch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight message and matching batch window at its destination airport."""
    run = Run.open(spark, data_dir)
    return assign_messages_to_batches(run.sources.table("flight_messages"), run.scope)
