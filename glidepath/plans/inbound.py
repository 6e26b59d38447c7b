"""Build inbound flights and their model inputs for scoring, without using future landing outcomes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.functions.times import add_micros, add_seconds, ceil_time
from glidepath.operators.columns import select_existing_columns, union_by_name
from glidepath.operators.per_key import first_per_key
from glidepath.plans.estimates import ESTIMATE_FIELDS
from glidepath.plans.extracts import DESTINATION, IS_WITHHELD, with_fallbacks_and_delays
from glidepath.plans.run import Run
from glidepath.sources.scratch import materialize
from glidepath.spec import ESTIMATE


class InboundPipelineRun(Run):
    """A pipeline run over all tracked flights. Does not read surveillance landings or position reports."""

    @cached_property
    def flights(self) -> DataFrame:
        """Tracked flights with the inputs from their first summary, plus ``inbound_from`` and ``inbound_until``.

        A flight is inbound until any message reports its landing. If none does, it expires once its
        maximum estimated landing time is too far in the past to predict from. Cancelled and sensitive
        flights are excluded; flights without a summary are kept with null inputs.
        """
        scope = self.scope
        keys = self.scope.flight_keys
        spec = self.parameters.spec
        summaries = scope.locate(
            self.sources.table("flight_summaries"), DESTINATION
        ).drop("window_start", "window_end")
        landing_reports = (
            self.sources.table("flight_messages")
            .filter(all_not_null("gufi", "arrival_runway_actual_time"))
            .groupBy("gufi")
            .agg(F.expr("min(ts) AS reported_at"))
        )
        flow, metering, _ = self._feeds
        max_estimates = (
            union_by_name(flow, metering)
            .groupBy(*keys)
            .agg(F.max(F.greatest(*ESTIMATE_FIELDS)).alias("last_due"))
        )
        tracked_flights = (
            self.extract("first_tracked")
            .join(max_estimates.filter(all_not_null("last_due")), keys)
            .join(
                with_fallbacks_and_delays(
                    first_per_key(summaries, keys, ["record_id"])
                ),
                keys,
                "left",
            )
            .filter(f"NOT ({IS_WITHHELD})")
            .join(landing_reports, "gufi", "left")
        )
        expires_at = add_seconds("last_due", -spec.label_limits[0])
        bounds = {
            "inbound_from": ceil_time(
                F.greatest("time_first_tracked", "window_start"),
                self.parameters.step_seconds,
            ),
            "inbound_until": F.least(
                "window_end", add_micros("reported_at", -1), expires_at
            ),
        }
        with_bounds = scope.attach(
            tracked_flights, "window_start", "window_end"
        ).withColumns(bounds)
        return materialize(
            select_existing_columns(
                with_bounds, [*keys, *spec.names, "time_first_tracked", *bounds]
            ),
            "inbound",
        )

    def scoring_inputs(self) -> DataFrame:
        """Return model inputs and ``ESTIMATE`` for inbound snapshots whose estimate is within the label limits."""
        spec = self.parameters.spec
        snapshots = self.instants((F.col("inbound_from"), F.col("inbound_until")))
        in_range = snapshots.filter(F.col(ESTIMATE).between(*spec.label_limits))
        return select_existing_columns(
            in_range, [*self.scope.flight_keys, "ts", *spec.names, ESTIMATE]
        )
