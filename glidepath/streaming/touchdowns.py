"""Match landing reports to position reports that may arrive in either order and arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glidepath.functions.times import add_seconds, floor_time
from glidepath.operators.columns import union_by_name
from glidepath.plans import extracts
from glidepath.plans.run import Run
from glidepath.streaming.sinks import DAY, DailyLog, day_of

# Time bucket size, in band widths. A new event reloads its flight's events from the same bucket.
PERIOD_IN_BANDS = 30


class TouchdownMatcher:
    """Stores landings and positions partitioned by event date, and rematches those a micro-batch affects.

    A stream-stream join without a watermark would hold every position report in the state store
    and emit every pair in the band. Instead, history is stored in Parquet, and each batch scans only
    the affected days and keeps only events near its own. The matching logic is shared with the batch job.
    """

    def __init__(
        self, run: Run, messages_df: DataFrame, reports_df: DataFrame, path: str
    ):
        self._scope = run.scope
        self._band = run.parameters.landing_band_seconds
        landings_df = extracts.extract_reported_landings(messages_df, run.scope)
        positions_df = extracts.filter_valid_positions(reports_df).filter(
            run.scope.in_period("position_ts")
        )
        self.halves = union_by_name(
            landings_df.selectExpr(
                "gufi", "arrival_runway_actual_time AS happened", "struct(*) AS landing"
            ),
            positions_df.selectExpr(
                "gufi", "position_timestamp AS happened", "struct(*) AS position"
            ),
        ).withColumn(DAY, day_of("happened"))
        self.pair_schema = StructType(
            [*landings_df.schema, *positions_df.drop("gufi").schema]
        )
        self._history = DailyLog(run.spark, path, self.halves.schema)

    def new_pairs(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch and return pairs including, per flight, one at least as close as any the batch completes."""
        self._history.append(batch_df, batch_id)
        band_bounds = F.array(
            add_seconds("happened", -self._band), add_seconds("happened", self._band)
        )
        bounds_df = self._history.read(batch_id).select(
            "gufi", F.explode(band_bounds).alias("happened")
        )
        period = floor_time("happened", PERIOD_IN_BANDS * self._band).alias("period")
        keys_df = bounds_df.select(
            "gufi", period, day_of("happened").alias(DAY)
        ).distinct()
        events_df = (
            self._history.days_of(keys_df)
            .select("*", period)
            .join(keys_df, ["period", "gufi"], "left_semi")
        )
        join_sides = (
            events_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("landing", "position")
        )
        return extracts.match_nearest_positions(*join_sides, self._scope, self._band)
