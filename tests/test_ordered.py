"""Tests comparing time-bucketed operators and time grids with simple, unbucketed reference implementations."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from glidepath.operators.grid import (
    STEPS_PER_RUN,
    instant_count,
    forward_fill_on_grid,
    build_time_grid,
)
from glidepath.operators.ordered import (
    COPIES_PER_CHUNK,
    count_neighbours,
    number_in_time_order,
    forward_fill_updates,
)
from tests.support import timestamp_at, table, to_sorted_tuples

UPDATES_SCHEMA = "k string, t timestamp_ntz, id bigint, v int"
SPANS_SCHEMA = "k string, first timestamp_ntz, last timestamp_ntz"
seeds = st.integers(0, 2**16)


def generate_updates(seed):
    rng = random.Random(seed)
    times = [*range(-60, 200, 15), 30.000001, 29.999999, 90_000, None]
    rows = [
        (
            rng.choice(["hot"] * 4 + ["a", "b", None]),
            rng.choice(times),
            n * 3_000_000,
            rng.choice([None, n]),
        )
        for n in rng.sample(range(500), 90)
    ]
    return rows + rows[:5]


def get_value_as_of(rows, key, time):
    candidates = [
        (t, n, v)
        for k, t, n, v in rows
        if k == key and None not in (t, v) and t <= time
    ]
    return max(candidates)[2] if candidates else None


@pytest.mark.parametrize("crowded", [False, True], ids=["even", "crowded"])
@given(seeds)
def test_numbering_matches_row_number_window(spark, crowded, seed):
    df = table(spark, UPDATES_SCHEMA, generate_updates(seed))
    expected_row_number = F.row_number().over(
        Window.partitionBy("k").orderBy(F.asc_nulls_last("t"), "id")
    )
    numbered_df = number_in_time_order(df, ["k"], "t", "id", "n", 40, crowded)
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        df.withColumn("n", expected_row_number)
    )


def test_duplicates_spanning_multiple_chunks_are_numbered_without_gaps(spark):
    num_duplicates = 2 * COPIES_PER_CHUNK + 1
    duplicates_df = table(spark, UPDATES_SCHEMA, [("a", 0, 1, 1)] * num_duplicates)
    numbered_df = number_in_time_order(duplicates_df, ["k"], "t", "id", "n")
    assert to_sorted_tuples(numbered_df, "n") == [
        (n,) for n in range(1, num_duplicates + 1)
    ]


@given(seeds)
def test_forward_fill_returns_latest_non_null_value(spark, seed):
    rows = generate_updates(seed)
    key_time_pairs = sorted({(k, t) for k, t, _, _ in rows if None not in (k, t)})
    filled_df = forward_fill_updates(
        table(spark, UPDATES_SCHEMA, rows), ["k"], "t", "id", ["v"], slice_width=40
    )
    assert to_sorted_tuples(filled_df) == [
        (k, timestamp_at(t), get_value_as_of(rows, k, t)) for k, t in key_time_pairs
    ]


@given(seeds)
def test_neighbour_bins_are_half_open_and_exclude_current_row(spark, seed):
    rows = [row for row in generate_updates(seed) if row[1] is not None]
    bins = {"before": (-60, -15), "around": (-15, 15), "after": (15, 30)}

    def count_in_bin(row_index, low, high):
        key, time = rows[row_index][:2]
        return sum(
            k == key
            and timestamp_at(time + low) <= timestamp_at(t) < timestamp_at(time + high)
            for k, t, _, _ in rows
        ) - (low <= 0 < high)

    expected = sorted(
        (row[2], *(count_in_bin(i, *edges) for edges in bins.values()))
        for i, row in enumerate(rows)
    )
    assert (
        to_sorted_tuples(
            count_neighbours(table(spark, UPDATES_SCHEMA, rows), ["k"], "t", bins),
            "id",
            *bins,
        )
        == expected
    )


def test_time_grid_includes_endpoints_and_skips_reversed_or_open_spans(spark):
    long_duration = 30 * (2 * STEPS_PER_RUN + 5)
    end_times = {
        "exact": 90.5,
        "between": 100,
        "single": 0.5,
        "reversed": 0,
        "open": None,
        "long": long_duration + 0.5,
    }
    spans_df = table(
        spark, SPANS_SCHEMA, [(name, 0.5, end) for name, end in end_times.items()]
    )
    grid_df = build_time_grid(spans_df, "first", "last", 30, "t")
    assert to_sorted_tuples(
        grid_df.groupBy("k").agg(F.countDistinct("t"), F.count("*"), F.max("t"))
    ) == [
        ("between", 4, 4, timestamp_at(90.5)),
        ("exact", 4, 4, timestamp_at(90.5)),
        (
            "long",
            2 * STEPS_PER_RUN + 6,
            2 * STEPS_PER_RUN + 6,
            timestamp_at(long_duration + 0.5),
        ),
        ("single", 1, 1, timestamp_at(0.5)),
    ]
    assert (
        spans_df.select(F.sum(instant_count("first", "last", 30))).first()[0]
        == grid_df.count()
    )


@given(seeds)
def test_forward_fill_on_grid_is_point_in_time_correct(spark, seed):
    rows = generate_updates(seed)
    spans = [("a", -120, 150), ("b", 10, 5), ("hot", 0, 170), ("silent", 0, 30)]
    input_dfs = table(spark, SPANS_SCHEMA, spans), table(spark, UPDATES_SCHEMA, rows)
    grid_df = forward_fill_on_grid(*input_dfs, ["k"], "first", "last", 30, "t", "id")
    expected = [
        (k, timestamp_at(t), get_value_as_of(rows, k, t))
        for k, start, end in spans
        for t in range(start, end + 1, 30)
    ]
    assert to_sorted_tuples(grid_df, "k", "t", "v") == expected
