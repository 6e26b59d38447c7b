"""Prediction evaluation metrics. The error is always actual minus predicted, in seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null, bin_start, quoted
from glidepath.functions.times import MICROS_PER_SECOND, to_micros
from glidepath.operators.quantiles import aggregate_with_quantiles, exact_quantiles

ACTUAL = "actual_seconds"
PREDICTED = "predicted_seconds"

ERROR_QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}

# Each metric is a SQL aggregate over the columns of ``with_errors``, or a (column, probability) quantile.
METRICS: dict[str, str | tuple[str, float]] = {
    "mean_absolute_error": "avg(absolute_error)",
    "median_absolute_error": ("absolute_error", 0.5),
    "mean_squared_error": "avg(error * error)",
    "rmse": "sqrt(avg(error * error))",
    "mean_absolute_percentage_error": "avg(percentage_error)",
    "median_absolute_percentage_error": ("percentage_error", 0.5),
    "percent_valid_predictions": f"100 * try_divide(count({PREDICTED}), count(*))",
}

# Metrics for which lower is better.
ERROR_METRICS = tuple(name for name in METRICS if name != "percent_valid_predictions")


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add the signed, absolute and percentage error. Percentage error is null when the actual value is 0."""
    error_sql = f"({ACTUAL} - {PREDICTED})"
    return predictions.selectExpr(
        "*",
        f"{error_sql} AS error",
        f"abs({error_sql}) AS absolute_error",
        f"try_divide(100 * abs({error_sql}), abs({ACTUAL})) AS percentage_error",
    )


def percent_within(thresholds: Sequence[int]) -> list[Column]:
    """Build aggregates for the percentage of absolute errors at or below each threshold, compared in whole microseconds."""
    error_micros = f"rint(absolute_error * {MICROS_PER_SECOND})"
    return [
        F.expr(f"100 * avg(int({error_micros} <= {to_micros(n)}))").alias(
            f"percent_within_{n}"
        )
        for n in thresholds
    ]


def compute_error_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    within_seconds: Sequence[int],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute row counts and the named ``METRICS`` (all by default) per key. Error metrics ignore null predictions."""
    names = list(METRICS if names is None else names)
    unknown = [name for name in names if name not in METRICS]
    if unknown:
        raise ValueError(f"unknown metric: {', '.join(unknown)}")
    counts = {"row_count": "count(*)", "predicted_rows": f"count({PREDICTED})"}
    sql_metrics = counts | {
        name: METRICS[name] for name in names if isinstance(METRICS[name], str)
    }
    aggregates = [
        F.expr(f"{sql} AS {name}") for name, sql in sql_metrics.items()
    ] + percent_within(within_seconds)
    quantiles = {name: METRICS[name] for name in names if name not in sql_metrics}
    metrics = aggregate_with_quantiles(
        with_errors(predictions), keys, aggregates, quantiles
    )
    return metrics.select(
        *keys, *counts, *names, *(quoted(f"percent_within_{n}") for n in within_seconds)
    )


def error_by_lookahead(
    predictions: DataFrame,
    keys: Sequence[str],
    bin_seconds: int,
    lookahead_col: str = ACTUAL,
) -> DataFrame:
    """Compute exact error quantiles per key and bin of ``lookahead_col``."""
    quantiles = {"median_absolute_error": METRICS["median_absolute_error"]}
    quantiles |= {
        name: ("error", probability) for name, probability in ERROR_QUANTILES.items()
    }
    binned = _with_lookahead_bin(predictions, bin_seconds, lookahead_col)
    bin_stats = exact_quantiles(
        binned, [*keys, "bin_lower"], quantiles, count_as="num_samples"
    )
    return bin_stats.selectExpr(
        *map(quoted, keys),
        "bin_lower",
        f"bin_lower + {bin_seconds // 2} AS bin_middle",
        f"bin_lower + {bin_seconds} AS bin_upper",
        "num_samples",
        *quantiles,
    )


def build_lookahead_report(
    predictions: DataFrame, keys: Sequence[str], bin_seconds: int
) -> DataFrame:
    """Run ``error_by_lookahead`` on two axes: actual and predicted time remaining."""
    unpivoted = predictions.selectExpr(
        "*",
        f"stack(2, 'actual', {ACTUAL}, 'predicted', {PREDICTED}) AS (axis, _lookahead)",
    )
    return error_by_lookahead(unpivoted, [*keys, "axis"], bin_seconds, "_lookahead")


def approximate_error_by_lookahead(
    predictions: DataFrame,
    keys: Sequence[str],
    bin_seconds: int,
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate error quantiles in one pass using mergeable sketches. Rank error is at most ``relative_error``."""
    approx_quantiles = F.percentile_approx(
        "error", list(ERROR_QUANTILES.values()), round(1 / relative_error)
    )
    grouped = _with_lookahead_bin(predictions, bin_seconds).groupBy(*keys, "bin_lower")
    return (
        grouped.agg(
            F.expr("count(*) AS num_samples"), approx_quantiles.alias("_quantiles")
        )
        .withColumns(
            {name: F.expr(f"_quantiles[{i}]") for i, name in enumerate(ERROR_QUANTILES)}
        )
        .drop("_quantiles")
    )


def within_by_lookahead(
    predictions: DataFrame,
    keys: Sequence[str],
    bin_seconds: int,
    within_seconds: Sequence[int],
) -> DataFrame:
    grouped = _with_lookahead_bin(predictions, bin_seconds).groupBy(*keys, "bin_lower")
    return grouped.agg(
        F.expr("count(*) AS num_samples"), *percent_within(within_seconds)
    )


def count_by_minute_bins(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per actual and predicted minute, giving a 2D histogram whose size does not grow with the row count."""
    minute_bins = [
        F.expr(f"floor({ACTUAL} / 60) AS actual_minute"),
        F.expr(f"floor({PREDICTED} / 60) AS predicted_minute"),
    ]
    return (
        predictions.filter(all_not_null(ACTUAL, PREDICTED))
        .groupBy(*keys, *minute_bins)
        .agg(F.expr("count(*) AS num_samples"))
    )


def _with_lookahead_bin(
    predictions: DataFrame, bin_seconds: int, lookahead_col: str = ACTUAL
) -> DataFrame:
    errors = with_errors(predictions.filter(all_not_null(ACTUAL, PREDICTED)))
    return errors.withColumn("bin_lower", bin_start(lookahead_col, bin_seconds))
