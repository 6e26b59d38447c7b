import numpy as np
import pytest

from glidepath.operators.evaluation import (
    error_by_lookahead,
    compute_error_metrics,
    build_lookahead_report,
    count_by_minute_bins,
)
from glidepath.operators.quantiles import exact_quantiles
from tests.support import table, to_sorted_tuples

SCORED_SCHEMA = "k string, actual_seconds double, predicted_seconds double"
PROBABILITIES = (0, 0.05, 0.5, 0.95, 1)


@pytest.mark.parametrize(
    "max_rows_per_cell", [1_000_000, 20], ids=["one division", "several divisions"]
)
def test_quantiles_match_numpy_for_edge_case_distributions(spark, max_rows_per_cell):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tails": rng.standard_cauchy(3000),
        "narrow": 1000 + rng.random(3000) * 1e-6,
        "mostly one value": np.concatenate(
            [np.full(2000, 7.0), rng.normal(7, 1e-3, 100)]
        ),
        "two far apart": np.array([-1e12, 1e12]),
        None: np.array([3.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None, float("nan")]
    ]
    quantile_specs = {
        f"q{n}": ("v", probability) for n, probability in enumerate(PROBABILITIES)
    }
    actual_rows = exact_quantiles(
        table(spark, "k string, v double", rows),
        ["k"],
        quantile_specs,
        max_rows_per_cell,
    ).collect()
    assert {row.k for row in actual_rows} == set(groups)
    for name, *quantiles in actual_rows:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], PROBABILITIES), rel=1e-12
        )


def test_metrics_exclude_null_predictions_and_percentage_errors_exclude_zero_actuals(
    spark,
):
    rows = [
        ("a", 100.0, 90.0),
        ("a", 200.0, 230.0),
        ("a", 0.0, 5.0),
        ("a", 50.0, None),
        ("b", 1.0, None),
    ]
    with_predictions, without_predictions = (
        compute_error_metrics(table(spark, SCORED_SCHEMA, rows), ["k"], [10])
        .orderBy("k")
        .collect()
    )
    assert with_predictions.asDict() == pytest.approx(
        {
            "k": "a",
            "row_count": 4,
            "predicted_rows": 3,
            "mean_absolute_error": 15,
            "median_absolute_error": 10,
            "mean_squared_error": 1025 / 3,
            "rmse": (1025 / 3) ** 0.5,
            "mean_absolute_percentage_error": 12.5,
            "median_absolute_percentage_error": 12.5,
            "percent_valid_predictions": 75,
            "percent_within_10": 200 / 3,
        }
    )
    assert without_predictions == (
        "b",
        1,
        0,
        None,
        None,
        None,
        None,
        None,
        None,
        0,
        None,
    )


def test_error_threshold_is_inclusive_despite_floating_point_rounding(spark):
    scored_df = table(spark, SCORED_SCHEMA, [("a", 16.1, 6.1), ("a", 16.100001, 6.1)])
    assert (
        compute_error_metrics(scored_df, ["k"], [10], names=[])
        .first()
        .percent_within_10
        == 50
    )


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="unknown metric: accuracy"):
        compute_error_metrics(
            table(spark, SCORED_SCHEMA, []), [], [], ["rmse", "accuracy"]
        )


def test_error_quantiles_are_interpolated(spark):
    scored_df = table(
        spark, SCORED_SCHEMA, [("a", 100.0, 100.0 - error) for error in (1, 2, 4, 10)]
    )
    row = error_by_lookahead(scored_df, [], 60).first()
    assert (
        row.bin_lower,
        row.bin_middle,
        row.bin_upper,
        row.q05,
        row.q50,
    ) == pytest.approx((60, 90, 120, 1.15, 3))


def test_actual_and_predicted_lookaheads_are_binned_independently(spark):
    scored_df = table(spark, SCORED_SCHEMA, [("a", -1.0, 700.0), ("a", 5.0, None)])
    assert to_sorted_tuples(
        build_lookahead_report(scored_df, [], 600), "axis", "bin_lower"
    ) == [("actual", -600), ("predicted", 600)]
    assert to_sorted_tuples(count_by_minute_bins(scored_df, [])) == [(-1, 11, 1)]
