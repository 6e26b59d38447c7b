import math

from glidepath.operators.drift import log2_bin, compute_drift_by_period
from tests.support import table


def test_drift_equals_total_variation_distance(spark):
    values_by_day = {
        1: ["x", "x", "y", None],
        2: ["x", "y", "x", None],
        3: ["x", "x", "x", "new"],
        4: ["new"],
    }
    rows = [
        ("a", day, day == 1, value)
        for day, values in values_by_day.items()
        for value in values
    ]
    input_df = table(
        spark,
        "k string, day int, known boolean, v string",
        [*rows, ("b", 1, None, "x")],
    )
    assert sorted(
        map(
            tuple,
            compute_drift_by_period(input_df, ["k"], "day", "known", ["v"]).collect(),
        )
    ) == [
        ("a", 1, "v", 4, 0, 0.0),
        ("a", 2, "v", 4, 0, 0.0),
        ("a", 3, "v", 4, 1, 0.5),
        ("a", 4, "v", 1, 1, 1.0),
        ("b", 1, "v", 1, 1, None),
    ]


def test_log2_bin_edges_double_for_positive_and_negative_values(spark):
    values = [0.0, 119.9, 120.0, 239.9, 240.0, -0.1, -120.0, math.nan, None]
    binned_df = table(spark, "n int, v double", list(enumerate(values))).select(
        "n", log2_bin("v", 60)
    )
    assert [bin_label for _, bin_label in sorted(binned_df.collect())] == [
        "1",
        "1",
        "2",
        "2",
        "3",
        "-1",
        "-2",
        None,
        None,
    ]
