"""Test countdown columns, which decrement the remaining seconds instead of subtracting timestamps at each grid step."""

from pyspark.sql import functions as F

from glidepath.functions.times import seconds_between
from glidepath.operators.grid import STEPS_PER_RUN, forward_fill_on_grid
from glidepath.plans.baseline import ESTIMATED, with_actual_and_estimate
from glidepath.plans.inbound import InboundPipelineRun
from glidepath.plans.run import Run
from glidepath.spec import BEST_TIME, LABEL, PREDICTED_RUNWAY
from tests.support import physical_plan, table, to_sorted_tuples


def find_per_instant_subtractions(df):
    """Return the physical plan lines that subtract timestamps downstream of the grid explode."""
    downstream_plan, explode_node, _ = physical_plan(df).partition("Generate explode")
    assert explode_node
    return [line for line in downstream_plan.splitlines() if " div INTERVAL" in line]


def test_countdown_equals_timestamp_difference(spark):
    span_rows = [
        ("a", 0.25, 7_200),
        ("long", 0, 30 * 3 * STEPS_PER_RUN),
        ("silent", 0, 90),
    ]
    spans_df = table(
        spark, "k string, first timestamp_ntz, last timestamp_ntz", span_rows
    )
    update_rows = [
        ("a", 45, 1, 5_400.000001),
        ("a", 2_000, 2, None),
        ("a", 4_000, 3, -2e9),
        ("long", -1, 4, 1e11),
    ]
    updates_df = table(
        spark, "k string, t timestamp_ntz, id bigint, due timestamp_ntz", update_rows
    )
    countdowns = {"to_due": F.col("due"), "to_last": "last"}
    grid_df = forward_fill_on_grid(
        spans_df,
        updates_df,
        ["k"],
        "first",
        "last",
        30,
        "t",
        "id",
        countdowns=countdowns,
    )
    expected_df = grid_df.select(
        "k",
        "t",
        *(seconds_between("t", target_time) for target_time in countdowns.values()),
    )
    assert to_sorted_tuples(grid_df, "k", "t", *countdowns) == to_sorted_tuples(
        expected_df
    )


def test_label_and_runway_lookup_avoid_timestamp_subtraction_after_explode(
    spark, awkward_dir
):
    df = Run.open(spark, awkward_dir).training_table().select(LABEL, PREDICTED_RUNWAY)
    assert find_per_instant_subtractions(df) == []


def test_inbound_estimates_avoid_timestamp_subtraction_after_explode(
    spark, awkward_dir
):
    df = with_actual_and_estimate(
        InboundPipelineRun.open(spark, awkward_dir).scoring_inputs()
    )
    assert find_per_instant_subtractions(df) == []
    estimates = to_sorted_tuples(df.select(ESTIMATED, seconds_between("ts", BEST_TIME)))
    assert estimates and all(
        -60 <= countdown == time_diff <= 36_000 for countdown, time_diff in estimates
    )
