"""Point-in-time snapshots of each flight at regular intervals, with training labels."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, all_not_null
from glidepath.functions.draws import uniform_draw
from glidepath.functions.times import (
    add_micros,
    add_seconds,
    ceil_time,
    floor_time,
    seconds_between,
    to_micros,
)
from glidepath.operators.columns import add_null_columns, add_suffix, union_by_name
from glidepath.operators.grid import (
    instant_count,
    forward_fill_on_grid,
    build_time_grid,
)
from glidepath.operators.ordered import count_neighbours
from glidepath.operators.skew import SkewProfile
from glidepath.plans.estimates import ESTIMATE_FIELDS, best_estimate_time
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.settings import Parameters
from glidepath.spec import (
    BEST_TIME,
    ESTIMATE,
    LABEL,
    LANDING_TIME,
    METERED_RUNWAY,
    PREDICTED_RUNWAY,
    TRACK_SPEC,
)

METERING_SUFFIX = "_tbfm"
NEIGHBOUR_PREFIX = f"num_{BEST_TIME}"
NEIGHBOUR_EDGES_MINUTES = (-15, -10, -5, -2, 2, 5, 10, 15)

Span = tuple[Column, Column]


def airborne_span(step_seconds: float) -> Span:
    """Return the span from take-off (falling back to the first tracked time) to one step after landing."""
    return F.coalesce(
        "departure_runway_actual_time", "time_first_tracked"
    ), add_seconds(LANDING_TIME, step_seconds)


def tracked_span(step_seconds: float) -> Span:
    """Return ``airborne_span`` without the steps before tracking began; empty if the flight was never tracked."""
    start, end = airborne_span(step_seconds)
    untracked_steps = instant_count(
        start, "time_first_tracked", step_seconds, before_end=True
    )
    return (
        F.when(
            all_not_null("time_first_tracked"),
            add_micros(start, untracked_steps * to_micros(step_seconds)),
        ),
        end,
    )


def clock_span(step_seconds: float) -> Span:
    """Return the span from the first tracked time to landing, aligned to a time grid shared by all flights."""
    return ceil_time("time_first_tracked", step_seconds), F.col(LANDING_TIME)


def build_flight_grid(flights: DataFrame, step_seconds: float) -> DataFrame:
    return build_time_grid(flights, *airborne_span(step_seconds), step_seconds, "ts")


def with_instant_counts(flights: DataFrame, step_seconds: float) -> DataFrame:
    """Add each flight's total (``instants``) and tracked (``tracked_instants``) snapshot counts."""
    spans = {
        "instants": airborne_span(step_seconds),
        "tracked_instants": tracked_span(step_seconds),
    }
    return flights.withColumns(
        {name: instant_count(*span, step_seconds) for name, span in spans.items()}
    )


def known_at_instants(
    flights: DataFrame,
    flow: DataFrame,
    metering: DataFrame,
    scope: Scope,
    parameters: Parameters,
    span: Span,
    tracks: DataFrame | None = None,
    extras: DataFrame | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return each flight's best estimate and latest messages, as whole records, at each timestamp in its span.

    ``ESTIMATE`` is the estimated seconds to landing. If ``flights`` has a landing time, ``LABEL`` is the actual value.
    """
    message_keys = [*scope.flight_keys, "ts", "record_id"]
    metered = add_suffix(metering, METERING_SUFFIX, message_keys)
    payload_sql = ", ".join(
        name for name in metered.columns if name not in message_keys
    )
    updates = [
        flow.selectExpr(*message_keys, "ts AS updated_at", "tfms_eta"),
        metered.selectExpr(
            *message_keys,
            "ts AS updated_at",
            f"arrival_runway_sta{METERING_SUFFIX} AS arrival_runway_sta",
            f"arrival_runway_eta{METERING_SUFFIX} AS arrival_runway_eta",
            f"struct({payload_sql}) AS metering",
        ),
    ]
    struct_cols = ["metering"]
    if tracks is not None:
        updates.append(_select_track_updates(tracks, scope))
        struct_cols.append("track")
    best_time = best_estimate_time("updated_at", parameters)
    countdown_targets = {ESTIMATE: best_time} | (
        {LABEL: LANDING_TIME} if LANDING_TIME in flights.columns else {}
    )
    states = _build_flight_states(
        flights,
        union_by_name(*updates),
        scope,
        parameters,
        span,
        extras,
        skew,
        countdown_targets,
    )
    return (
        states.withColumn(BEST_TIME, best_time)
        .selectExpr("*", *(f"{name}.*" for name in struct_cols))
        .drop("updated_at", *ESTIMATE_FIELDS, *struct_cols)
    )


def get_positions_at_instants(
    flights: DataFrame, tracks: DataFrame, scope: Scope, parameters: Parameters
) -> DataFrame:
    """Return each flight's latest track message and the age of its position at each snapshot timestamp."""
    states = _build_flight_states(
        flights,
        _select_track_updates(tracks, scope),
        scope,
        parameters,
        airborne_span(parameters.step_seconds),
    )
    age = seconds_between("last_tfm_position_timestamp", "ts")
    return states.select(*scope.flight_keys, "ts", "track.*").withColumn(
        "position_age_seconds", age
    )


def with_sample_flag(snapshots: DataFrame, parameters: Parameters) -> DataFrame:
    """Flag a random sample of snapshots for training, since consecutive snapshots are nearly identical."""
    random_value = uniform_draw(parameters.seed, "sample", AIRPORT, "gufi", "ts")
    flagged = snapshots.withColumn(
        "train_sample", random_value < parameters.sample_share
    )
    return flagged if parameters.keep_unsampled else flagged.filter("train_sample")


def with_fallback_runway(snapshots: DataFrame, scope: Scope, source: str) -> DataFrame:
    """Add runway prediction columns without running the classifier.

    ``source`` is ``metered`` to copy the metered runway, ``null`` for a null prediction, or
    ``null_probabilities`` for one null column per known runway.
    """
    if source == "metered":
        return snapshots.withColumn(PREDICTED_RUNWAY, F.col(METERED_RUNWAY))
    if source == "null":
        return add_null_columns(snapshots, {PREDICTED_RUNWAY: "string"})
    if source == "null_probabilities":
        return add_null_columns(
            snapshots, dict.fromkeys(probability_columns(scope), "double")
        )
    raise ValueError(f"unknown runway source: {source}")


def probability_columns(scope: Scope) -> list[str]:
    runways = dict.fromkeys(
        runway for airport in scope.airports for runway in airport.known_runways
    )
    return [f"{PREDICTED_RUNWAY}_{runway}" for runway in runways]


def neighbour_counts(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Count other flights metered to the same runway, binned by relative ETA. Snapshots must share a time grid."""

    def format_offset(minutes: int) -> str:
        return f"{'m' if minutes < 0 else 'p'}{abs(minutes)}"

    bins = {
        f"{NEIGHBOUR_PREFIX}_{format_offset(low)}_{format_offset(high)}": (
            60 * low,
            60 * high,
        )
        for low, high in pairwise(NEIGHBOUR_EDGES_MINUTES)
    }
    arrivals = snapshots.select(
        *scope.flight_keys, "ts", METERED_RUNWAY, BEST_TIME
    ).filter(all_not_null(METERED_RUNWAY))
    return count_neighbours(
        arrivals, ["ts", *scope.keys, METERED_RUNWAY], BEST_TIME, bins
    )


def with_neighbour_counts(
    snapshots: DataFrame, counts: DataFrame, scope: Scope, step_seconds: float
) -> DataFrame:
    """Left-join ``neighbour_counts`` by flight and timestamp floored to the shared grid; unmatched rows get nulls."""
    count_cols = [name for name in counts.columns if name.startswith(NEIGHBOUR_PREFIX)]
    counts_by_tick = counts.selectExpr(
        *scope.flight_keys,
        "ts AS _tick",
        *(f"double({name}) AS {name}" for name in count_cols),
    )
    with_tick = snapshots.withColumn("_tick", floor_time("ts", step_seconds))
    return with_tick.join(counts_by_tick, [*scope.flight_keys, "_tick"], "left").drop(
        "_tick"
    )


def _select_track_updates(tracks: DataFrame, scope: Scope) -> DataFrame:
    return tracks.select(
        *scope.flight_keys,
        "ts",
        "record_id",
        F.struct(*TRACK_SPEC.names).alias("track"),
    )


def _build_flight_states(
    flights: DataFrame,
    updates: DataFrame,
    scope: Scope,
    parameters: Parameters,
    span: Span,
    extras: DataFrame | None = None,
    skew: SkewProfile | None = None,
    countdown_targets: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    # Sorting is fastest with the highest-cardinality key first.
    keys = ["gufi", *scope.keys]
    step = parameters.step_seconds
    return forward_fill_on_grid(
        flights,
        updates,
        keys,
        *span,
        step,
        "ts",
        "record_id",
        extras,
        skew,
        countdown_targets,
    )
