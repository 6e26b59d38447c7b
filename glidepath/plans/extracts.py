"""Raw extracts: each source table filtered by airport and time window.

Each result starts with the scope's key columns. Codes are matched exactly, and duplicate rows are
preserved unless an extract is defined per flight.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.functions.times import (
    add_micros,
    micros_between,
    seconds_between,
    to_micros,
)
from glidepath.operators.asof import nearest_in_band
from glidepath.operators.joins import lookup_join
from glidepath.operators.ordered import number_in_time_order
from glidepath.operators.per_key import first_per_key
from glidepath.operators.skew import SkewProfile
from glidepath.operators.slices import AXIS_POSITION, SLICE, SlicedAxis
from glidepath.plans.scope import Scope
from glidepath.sources.schemas import get_extract_columns

DESTINATION = "arrival_aerodrome_icao_name"
BULLETIN_ISSUE_MARGIN_HOURS = 24

IS_TRACKED = "last_update_source IN ('TFM', 'TMA') AND gufi IS NOT NULL AND position_latitude IS NOT NULL"
IS_LANDING_REPORT = "last_update_source = 'SMES' AND gufi IS NOT NULL AND arrival_runway_actual_time IS NOT NULL"
IS_WITHHELD = "cancelled IS NOT NULL OR sensitive_data IS TRUE"

# Summary fields reported by multiple sources, mapped to their fallback columns in priority order.
FALLBACKS = {
    "arrival_stand_actual": ("arrival_stand_user", "arrival_stand_airline"),
    "arrival_stand_actual_time": ("arrival_stand_airline_time",),
    "arrival_runway_actual": (
        "arrival_runway_user",
        "arrival_runway_assigned",
        "arrival_runway_airline",
    ),
    "departure_stand_actual_time": ("departure_stand_airline_time",),
    "departure_runway_actual": (
        "departure_runway_user",
        "departure_runway_assigned",
        "departure_runway_airline",
    ),
}

# Take-off delay types, mapped to the planned time that each is measured from.
DEPARTURE_DELAY_PREFIX = "actual_departure_runway_"
PLANNED_TAKE_OFF_COLUMNS = {
    "delay_vs_schedule": "departure_runway_scheduled_time",
    "edct_compliance": "estimated_departure_clearance_time",
    "apreq_compliance": "departure_runway_metered_time_value",
}


def as_extract(rows: DataFrame, name: str, scope: Scope) -> DataFrame:
    """Select the scope's keys and the declared columns of the named extract."""
    return rows.selectExpr(*scope.keys, *get_extract_columns(name))


def destinations(summaries: DataFrame, scope: Scope) -> DataFrame:
    """Return the distinct (flight, destination) pairs in the summaries for airports in scope."""
    return (
        summaries.filter(F.col(DESTINATION).isin(scope.codes))
        .select("gufi", DESTINATION)
        .distinct()
    )


def metering_feed(
    metering: DataFrame,
    flights: DataFrame,
    scope: Scope,
    lookback_hours: int,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Extract arrival-metering updates for the flights from ``destinations``, excluding replayed messages."""
    inbound = _join_inbound_flights(
        drop_replays(metering), flights, scope, lookback_hours, skew
    )
    return as_extract(inbound, "metering_feed", scope)


def drop_replays(metering: DataFrame) -> DataFrame:
    """Drop replayed metering messages, as well as those with a null ``sync_message`` flag."""
    return metering.filter("NOT sync_message").drop("sync_message")


def track_feed(
    tracks: DataFrame, flights: DataFrame, scope: Scope, lookback_hours: int
) -> DataFrame:
    """Extract en-route track updates for the flights from ``destinations``."""
    return as_extract(
        _join_inbound_flights(tracks, flights, scope, lookback_hours),
        "track_feed",
        scope,
    )


def flow_estimates(messages: DataFrame, scope: Scope, lookback_hours: int) -> DataFrame:
    """Extract the traffic-flow system's landing estimates."""
    estimates = messages.filter(
        "last_update_source = 'TFM' AND arrival_runway_estimated_time IS NOT NULL"
    )
    return _filter_to_window(estimates, scope, lookback_hours).selectExpr(
        *scope.keys,
        "record_id",
        "gufi",
        "ts",
        "arrival_runway_estimated_time AS tfms_eta",
    )


def filter_tracked_messages(
    messages: DataFrame, scope: Scope, lookback_hours: int
) -> DataFrame:
    """Keep flow and metering messages that contain a position for an inbound flight."""
    return _filter_to_window(messages.filter(IS_TRACKED), scope, lookback_hours)


def first_tracked(messages: DataFrame, scope: Scope, lookback_hours: int) -> DataFrame:
    """Return the time each inbound flight was first tracked."""
    by_flight = filter_tracked_messages(messages, scope, lookback_hours).groupBy(
        *scope.flight_keys
    )
    return by_flight.agg(F.expr("min(ts) AS time_first_tracked"))


def extract_milestones(
    messages: DataFrame, scope: Scope, lookback_hours: int
) -> DataFrame:
    """Compute ``first_tracked`` and deduplicated ``extract_reported_landings`` in a single scan.

    Only the landing rows have a landing time.
    """
    events = _filter_to_window(
        messages.filter(f"({IS_TRACKED}) OR ({IS_LANDING_REPORT})"),
        scope,
        lookback_hours,
    )
    landing = F.expr(
        f"CASE WHEN {IS_LANDING_REPORT} THEN arrival_runway_actual_time END AS arrival_runway_actual_time"
    )
    aggregates = [
        "min(ts) AS time_first_tracked",
        "min(record_id) AS record_id",
        "min_by(ts, record_id) AS ts",
    ]
    in_scope_events = events.filter(F.expr(IS_TRACKED) | scope.in_window("ts"))
    return in_scope_events.groupBy(*scope.flight_keys, landing).agg(
        *map(F.expr, aggregates)
    )


def first_tracked_by_chunk(
    messages: DataFrame, scope: Scope, lookback_hours: int, chunk_days: int
) -> DataFrame:
    """Compute ``first_tracked`` and the tracked message count within each chunk of the window.

    Chunks are start-inclusive and end-exclusive, so each message belongs to exactly one. The first
    chunk also includes the lookback period, and the last includes the window's end timestamp.
    """
    chunk_micros = to_micros(timedelta(days=chunk_days).total_seconds())
    clamped_ts = F.greatest(F.least("ts", add_micros("window_end", -1)), "window_start")
    chunk_start = add_micros(
        clamped_ts, -F.pmod(micros_between("window_start", clamped_ts), chunk_micros)
    )
    chunks = filter_tracked_messages(messages, scope, lookback_hours).withColumn(
        "chunk_start", chunk_start
    )
    return chunks.groupBy(*scope.keys, "chunk_start", "gufi").agg(
        F.expr("min(ts) AS time_first_tracked"), F.expr("count(*) AS message_count")
    )


def flight_summary(summaries: DataFrame, scope: Scope) -> DataFrame:
    """Extract flights that landed in the window, with fallbacks applied and three take-off delays added."""
    landed = scope.locate(summaries, DESTINATION).filter(
        scope.in_window("arrival_runway_actual_time")
    )
    return as_extract(
        with_fallbacks_and_delays(landed.filter(f"NOT ({IS_WITHHELD})")),
        "flight_summary",
        scope,
    )


def with_fallbacks_and_delays(summaries: DataFrame) -> DataFrame:
    """Coalesce each field in ``FALLBACKS`` with its fallback columns, and add the take-off delays."""
    coalesced = {
        name: F.coalesce(name, *fallbacks) for name, fallbacks in FALLBACKS.items()
    }
    delays = {
        DEPARTURE_DELAY_PREFIX
        + delay_type: seconds_between(planned_col, "departure_runway_actual_time")
        for delay_type, planned_col in PLANNED_TAKE_OFF_COLUMNS.items()
    }
    return summaries.withColumns(coalesced | delays)


def join_landings_to_airports(
    landings: DataFrame, scope: Scope, *settings: str
) -> DataFrame:
    """Join surveillance landings to airports on the three-letter IATA code used by that table."""
    return scope.locate(
        landings, "arrival_aerodrome_iata_name", *settings, by="airport_iata"
    )


def surveillance_landings(landings: DataFrame, scope: Scope) -> DataFrame:
    """Extract ground-truth landings.

    ``points_on_runway`` must be true at airports with surface surveillance and false at those without.
    """
    return (
        join_landings_to_airports(landings, scope, "surface_surveillance_available")
        .filter(scope.in_window("arrival_runway_actual_time"))
        .filter("points_on_runway = surface_surveillance_available")
        .transform(as_extract, "surveillance_landings", scope)
    )


def landing_position(
    landings: DataFrame, reports: DataFrame, scope: Scope, band_seconds: float
) -> DataFrame:
    """Return each flight's position report nearest in time to a landing from ``extract_reported_landings``."""
    pairs = match_nearest_positions(
        landings, filter_valid_positions(reports), scope, band_seconds
    )
    return as_extract(best_pairs(pairs, scope), "landing_position", scope)


def extract_reported_landings(messages: DataFrame, scope: Scope) -> DataFrame:
    """Extract the landing times reported by the surface system."""
    return _filter_to_window(messages.filter(IS_LANDING_REPORT), scope).selectExpr(
        *scope.flight_keys, "record_id", "ts", "arrival_runway_actual_time"
    )


def filter_valid_positions(reports: DataFrame) -> DataFrame:
    valid = reports.filter(
        all_not_null(
            "gufi",
            "ts",
            "position_timestamp",
            "position_latitude",
            "position_longitude",
        )
    )
    return valid.withColumnsRenamed(
        {
            "record_id": "position_record_id",
            "ts": "position_ts",
            "last_update_source": "position_source",
        }
    )


def match_nearest_positions(
    landings: DataFrame, positions: DataFrame, scope: Scope, band_seconds: float
) -> DataFrame:
    """Match each landing to its flight's position that is nearest in time, within ``band_seconds``.

    The inputs come from ``extract_reported_landings`` and ``filter_valid_positions``.
    """
    keys = scope.flight_keys
    # Positions have no airport column, so get it by joining to landings in the same short time slice.
    # This also drops the many positions that are not near a landing, and splits hot flight keys.
    axis = SlicedAxis(is_time=True, width=3 * band_seconds)
    landing_times = landings.select(
        *keys, axis.place("arrival_runway_actual_time").alias(AXIS_POSITION)
    )
    landing_slices = (
        axis.copy_to_slices(landing_times, band_seconds, band_seconds)
        .drop(AXIS_POSITION)
        .distinct()
    )
    # Both sides grow with the feeds, so use a sort-merge join instead of broadcasting either.
    landing_slices = scope.attach(landing_slices, "window_start", "window_end").hint(
        "merge"
    )
    candidates = (
        positions.filter(scope.in_period("position_ts"))
        .withColumn(SLICE, axis.slice_of(axis.place("position_timestamp")))
        .transform(lookup_join, landing_slices, [SLICE, "gufi"])
        .filter(scope.in_window("position_ts"))
        .drop(SLICE, "window_start", "window_end")
    )
    pairs = nearest_in_band(
        first_per_key(landings, ["arrival_runway_actual_time", *keys], ["record_id"]),
        candidates,
        keys,
        "arrival_runway_actual_time",
        "position_timestamp",
        band=band_seconds,
        prefer=["position_source", "position_record_id"],
    )
    return pairs.filter(all_not_null("position_timestamp"))


def best_pairs(pairs: DataFrame, scope: Scope) -> DataFrame:
    """Return the landing-position pair with the smallest time gap for each flight."""
    time_gap = F.abs(micros_between("arrival_runway_actual_time", "position_timestamp"))
    return first_per_key(
        pairs,
        scope.flight_keys,
        [time_gap, "position_source", "position_record_id", "record_id"],
    )


def first_schedule(messages: DataFrame, scope: Scope) -> DataFrame:
    """Return each flight's first published gate times that were still in the future when they were sent."""
    future_times = {
        name: F.expr(f"CASE WHEN {name} > ts THEN {name} END")
        for name in ("departure_stand_airline_time", "arrival_stand_airline_time")
    }
    return get_earliest_gate_times(
        _filter_to_window(messages, scope).withColumns(future_times), scope.flight_keys
    )


def get_earliest_gate_times(
    messages: DataFrame, flight_keys: Sequence[str]
) -> DataFrame:
    """Return each flight's first reported departure and arrival gate times, with their message timestamps.

    The departure and arrival times are selected independently.
    """
    aggregates, columns = [], []
    for direction in ("departure", "arrival"):
        gate = f"{direction}_stand_airline_time"
        aggregates.append(
            F.expr(
                f"min(struct(ts, record_id, {gate})) FILTER (WHERE {gate} IS NOT NULL) AS {direction}"
            )
        )
        scheduled = f"{direction}_stand_scheduled_time"
        columns += [
            f"{direction}.ts AS {scheduled}_timestamp",
            f"{direction}.{gate} AS {scheduled}",
        ]
    return (
        messages.filter(all_not_null("gufi", "ts"))
        .filter(
            "departure_stand_airline_time IS NOT NULL OR arrival_stand_airline_time IS NOT NULL"
        )
        .groupBy(*flight_keys)
        .agg(*aggregates)
        .selectExpr(*flight_keys, *columns)
    )


def route_history(messages: DataFrame, scope: Scope) -> DataFrame:
    """Extract all route messages, numbered chronologically within each flight."""
    columns = ["record_id", "ts", "route_text", "fix_list_values"]
    routes = _filter_to_window(
        messages.filter(all_not_null("route_text")), scope
    ).select(*scope.flight_keys, *columns)
    numbered = number_in_time_order(
        routes, scope.flight_keys, "ts", "record_id", "message_no"
    )
    return numbered.select(*scope.flight_keys, "message_no", *columns)


def airport_configs(bulletins: DataFrame, scope: Scope) -> DataFrame:
    """Extract runway and weather bulletins that took effect in the window and were issued in or near it."""
    return (
        scope.locate(bulletins, "airport_id")
        .filter(scope.in_window("start_time"))
        .filter(
            scope.in_window(
                "datis_time", BULLETIN_ISSUE_MARGIN_HOURS, BULLETIN_ISSUE_MARGIN_HOURS
            )
        )
        .withColumnRenamed("start_time", "ts")
        .select(
            *scope.keys,
            "record_id",
            "ts",
            "arrival_runways",
            "departure_runways",
            "weather_report",
        )
    )


def _filter_to_window(
    messages: DataFrame, scope: Scope, lookback_hours: int = 0
) -> DataFrame:
    return scope.locate(messages, DESTINATION).filter(
        scope.in_window("ts", lookback_hours)
    )


def _join_inbound_flights(
    feed: DataFrame,
    flights: DataFrame,
    scope: Scope,
    lookback_hours: int,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join a feed with no destination column to each flight's ``destinations``, then filter to the window."""
    filtered = feed.filter(scope.in_period("ts", lookback_hours))
    return _filter_to_window(
        lookup_join(filtered, flights, ["gufi"], spread_by="ts", skew=skew),
        scope,
        lookback_hours,
    )
