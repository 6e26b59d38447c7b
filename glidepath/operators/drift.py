"""Feature drift: compare each period's value distribution with a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import as_column


def log2_bin(column: str, unit: float) -> Column:
    """Return a value's signed log2 bin label. From two units on either side of 0, each bin doubles in width."""
    value = F.nanvl(as_column(column).cast("double"), F.lit(None))
    bit_length = F.length(F.bin(F.floor(F.abs(value) / unit)))
    return F.when(value < 0, -bit_length).otherwise(bit_length).cast("string")


def compute_drift_by_period(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    baseline_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Compute drift from the baseline per key, period and string column in ``features``.

    The boolean ``baseline_col`` flags the baseline rows. ``drift`` is the total variation
    distance: the fraction of the period's rows that would have to change value for the two
    distributions to match. ``unseen_rows`` counts rows whose value is not in the baseline. Null is
    its own category. In a group with no baseline rows, all rows are unseen and ``drift`` is null.

    The input is scanned once, and only the value counts are shuffled.
    """
    unpivoted = df.unpivot(
        [*keys, period_col, baseline_col], list(features), "feature", "value"
    )
    counts = unpivoted.groupBy(*keys, "feature", period_col, "value").agg(
        F.count("*").alias("rows"), F.count_if(baseline_col).alias("known_rows")
    )

    def window_sum(name: str, *partition_cols: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*keys, "feature", *partition_cols))

    shares = counts.withColumns(
        {
            "share": F.col("rows") / window_sum("rows", period_col),
            "known_share": F.try_divide(
                window_sum("known_rows", "value"), window_sum("known_rows")
            ),
        }
    )
    share_diff = F.col("share") - F.col("known_share")
    return shares.groupBy(*keys, period_col, "feature").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("known_share") > 0, 0).otherwise(F.col("rows"))).alias(
            "unseen_rows"
        ),
        F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff)).alias("drift"),
    )
