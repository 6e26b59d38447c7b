"""Select the best landing estimate across feeds and pair estimates with actual landing times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.functions.times import seconds_between
from glidepath.operators.columns import union_by_name
from glidepath.operators.evaluation import ACTUAL, PREDICTED
from glidepath.operators.joins import lookup_join
from glidepath.operators.ordered import forward_fill_updates
from glidepath.plans.extracts import drop_replays
from glidepath.settings import Parameters
from glidepath.spec import BEST_TIME

# The flow system's estimate, and the metering system's scheduled and estimated landing times.
ESTIMATE_FIELDS = ("tfms_eta", "arrival_runway_sta", "arrival_runway_eta")


def best_estimate_time(updated_at_col: str, parameters: Parameters) -> Column:
    """Return the highest-priority non-null estimate. The priority order changes once a flight is tracked."""
    is_tracked = F.expr(f"{updated_at_col} >= time_first_tracked")
    tracked_estimate = F.when(is_tracked, F.coalesce(*parameters.priority_once_tracked))
    return tracked_estimate.otherwise(F.coalesce(*parameters.priority_before_tracked))


def build_estimate_timeline(
    flow: DataFrame,
    metering: DataFrame,
    first_tracked: DataFrame,
    flight_keys: Sequence[str],
    parameters: Parameters,
) -> DataFrame:
    """Return each flight's forward-filled estimates and best estimate at every update time in either feed."""
    # Forward-fill the first-tracked time along with the estimates to avoid a join.
    updates = union_by_name(
        union_by_name(flow, metering).withColumn("updated_at", F.col("ts")),
        first_tracked.withColumn("ts", F.col("time_first_tracked")),
    )
    fields = [*ESTIMATE_FIELDS, "updated_at", "time_first_tracked"]
    timeline = forward_fill_updates(
        updates, flight_keys, "ts", "record_id", fields
    ).filter("updated_at = ts")
    return timeline.select(
        *flight_keys,
        "ts",
        *ESTIMATE_FIELDS,
        best_estimate_time("ts", parameters).alias(BEST_TIME),
    )


def get_first_landings(landings: DataFrame) -> DataFrame:
    """Return each flight's earliest surveillance landing at any airport as ``landing_time``."""
    valid_landings = landings.filter(all_not_null("gufi", "arrival_runway_actual_time"))
    return valid_landings.groupBy("gufi").agg(
        F.expr("min(arrival_runway_actual_time) AS landing_time")
    )


def with_time_to_landing(
    messages: DataFrame, landings: DataFrame, limits: tuple[float, float]
) -> DataFrame:
    """Add the actual seconds until the landing from ``get_first_landings``, keeping values within ``limits``."""
    joined = lookup_join(messages, landings, ["gufi"], spread_by="ts")
    labeled = joined.withColumn(ACTUAL, seconds_between("ts", "landing_time"))
    return labeled.filter(F.col(ACTUAL).between(*limits))


def extract_message_estimates(
    messages: DataFrame, landings: DataFrame, limits: tuple[float, float]
) -> DataFrame:
    """Return predicted and actual seconds to landing for flight messages that contain an estimate."""
    estimates = with_time_to_landing(
        messages.filter(all_not_null("arrival_runway_estimated_time")), landings, limits
    )
    predicted = seconds_between("ts", "arrival_runway_estimated_time")
    return estimates.select(
        "last_update_source", "ts", ACTUAL, predicted.alias(PREDICTED)
    )


def build_feed_predictions(
    messages: DataFrame,
    metering: DataFrame,
    landings: DataFrame,
    limits: tuple[float, float],
) -> DataFrame:
    """Build predictions with each feed as a separate ``model``. A missing estimate gives a null prediction."""
    message_estimates = messages.filter(
        "last_update_source IN ('TFM', 'TMA', 'AIRLINE')"
    ).selectExpr(
        "gufi",
        "ts",
        "last_update_source AS model",
        "arrival_runway_estimated_time AS estimate",
    )
    metering_estimates = drop_replays(metering).selectExpr(
        "gufi",
        "ts",
        "stack(2, 'metering_sta', arrival_runway_sta, 'metering_eta', arrival_runway_eta) AS (model, estimate)",
    )
    labeled = with_time_to_landing(
        union_by_name(message_estimates, metering_estimates), landings, limits
    )
    return labeled.select(
        "model", ACTUAL, seconds_between("ts", "estimate").alias(PREDICTED)
    )
