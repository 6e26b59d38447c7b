"""Test as-of joins against a brute-force reference and pandas."""

import random

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glidepath.operators.asof import asof_join, count_in_band, nearest_in_band
from glidepath.operators.packed import PackedAsof
from tests.support import table, to_sorted_tuples

NAN = float("nan")
seeds = st.integers(0, 2**16)


def generate_events(seed, count, missing_values=(None,)):
    """Generate (id, key, time) rows with one hot key, many ties, long gaps, nulls and a few exact duplicates."""
    rng = random.Random(seed)
    times = [*range(-20, 21, 2), -500, 499, 500, *missing_values]
    rows = [
        (n, rng.choice(["hot"] * 5 + [*"abcdef", None]), rng.choice(times))
        for n in rng.sample(range(999), count)
    ]
    return rows + rows[:3]


def create_join_inputs(spark, left_rows, right_rows, time_type="timestamp_ntz"):
    return table(spark, f"id int, k string, t {time_type}", left_rows), table(
        spark, f"rid int, k string, rt {time_type}", right_rows
    )


def find_candidate_matches(left_row, right_rows):
    """Return (signed time difference, id) for each right row with the same join key, skipping missing keys and times."""
    _, left_key, left_time = left_row
    if left_key is None or pd.isna(left_time):
        return []
    return [
        (right_time - left_time, rid)
        for rid, right_key, right_time in right_rows
        if right_key == left_key and not pd.isna(right_time)
    ]


def find_best_match(left_row, right_rows, direction, allow_exact=True, tolerance=None):
    candidates = [
        (
            abs(delta),
            delta,
            -rid if delta < 0 or delta == 0 and direction != "forward" else rid,
            rid,
        )
        for delta, rid in find_candidate_matches(left_row, right_rows)
        if {"backward": delta <= 0, "forward": delta >= 0, "nearest": True}[direction]
        and (allow_exact or delta)
        and (tolerance is None or abs(delta) <= tolerance)
    ]
    return min(candidates)[-1] if candidates else None


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize("crowded", [False, True], ids=["even", "crowded"])
@given(
    seeds, st.booleans(), st.sampled_from([None, 0, 4, 480]), st.sampled_from([3, 3600])
)
def test_asof_join_matches_brute_force(
    spark, direction, crowded, seed, allow_exact, tolerance, slice_width
):
    left_rows = generate_events(seed, 120)
    right_rows = generate_events(seed + 1, 70)
    match_options = {
        "direction": direction,
        "allow_exact": allow_exact,
        "tolerance": tolerance,
    }
    slice_options = {"slice_width": slice_width, "crowded": crowded}
    joined_df = asof_join(
        *create_join_inputs(spark, left_rows, right_rows),
        ["k"],
        "t",
        "rt",
        tie_break="rid",
        **match_options,
        **slice_options,
    )
    assert to_sorted_tuples(joined_df, "id", "rid") == [
        (row[0], find_best_match(row, right_rows, **match_options))
        for row in sorted(left_rows)
    ]


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_matches_pandas_on_numeric_columns(spark, direction):
    left_df, right_df = (
        df.dropna()
        for df in create_join_inputs(
            spark, generate_events(1, 120), generate_events(2, 70), "double"
        )
    )
    expected = pd.merge_asof(
        left_df.toPandas().sort_values("t"),
        right_df.toPandas().sort_values(["rt", "rid"]),
        left_on="t",
        right_on="rt",
        by="k",
        direction=direction,
    )
    joined_df = asof_join(
        left_df,
        right_df,
        ["k"],
        "t",
        "rt",
        tie_break="rid",
        direction=direction,
        slice_width=7,
    )
    assert to_sorted_tuples(joined_df.fillna(-1), "id", "rid") == sorted(
        zip(expected.id, expected.rid.fillna(-1), strict=True)
    )


def test_asof_join_preserves_nulls_in_matched_row(spark):
    left_df = table(spark, "k string, t timestamp_ntz", [("a", 5), ("a", 90_000)])
    right_rows = [("a", 1, 1, "old"), ("a", 5, 2, "tied"), ("a", 5, 3, None)]
    right_df = table(
        spark, "k string, rt timestamp_ntz, rid int, value string", right_rows
    )
    assert to_sorted_tuples(
        asof_join(left_df, right_df, ["k"], "t", "rt", tie_break="rid"), "rid", "value"
    ) == [(3, None), (3, None)]


def test_asof_join_preserves_left_rows_when_right_is_empty(spark):
    joined_df = asof_join(
        *create_join_inputs(spark, [(1, "a", 0)], []), ["k"], "t", "rt", tie_break="rid"
    )
    assert to_sorted_tuples(joined_df, "id", "rid") == [(1, None)]


def test_asof_join_rejects_invalid_arguments(spark):
    left_df, right_df = create_join_inputs(spark, [], [])
    with pytest.raises(ValueError, match="unknown direction"):
        asof_join(
            left_df, right_df, ["k"], "t", "rt", tie_break="rid", direction="sideways"
        )
    with pytest.raises(ValueError, match="both sides have"):
        asof_join(left_df, left_df, ["k"], "t", "t", tie_break="id")
    with pytest.raises(TypeError, match="time cannot be matched with a number"):
        asof_join(left_df, right_df, ["k"], "t", "rid", tie_break="rid")


@pytest.mark.parametrize(
    "max_rows_per_pack", [256, 8], ids=["all packed", "hot key unpacked"]
)
def test_packed_asof_matches_brute_force(spark, max_rows_per_pack):
    left_rows = generate_events(3, 200, (None, NAN))
    right_rows = generate_events(4, 90, (None, NAN))
    left_df, right_df = create_join_inputs(spark, left_rows, right_rows, "double")
    packed = PackedAsof(right_df, ["k"], "rt", "rid", max_rows_per_pack)
    matched_df = packed.next_within(left_df.join(packed.packs, "k", "left"), "t", 4)
    expected = [
        (row[0], find_best_match(row, right_rows, "forward", tolerance=4))
        for row in sorted(left_rows)
    ]
    assert to_sorted_tuples(matched_df, "id", "rid") == expected


@given(seeds)
def test_nearest_in_band_excludes_boundary_and_breaks_ties_regardless_of_direction(
    spark, seed
):
    left_rows = generate_events(seed, 120)
    right_rows = generate_events(seed + 1, 70)
    joined_df = nearest_in_band(
        *create_join_inputs(spark, left_rows, right_rows),
        ["k"],
        "t",
        "rt",
        band=6,
        prefer=["rid"],
        slice_width=1,
    )
    expected = [
        (
            row[0],
            min(
                (
                    (abs(delta), rid)
                    for delta, rid in find_candidate_matches(row, right_rows)
                    if abs(delta) < 6
                ),
                default=(0, None),
            )[1],
        )
        for row in sorted(left_rows)
    ]
    assert to_sorted_tuples(joined_df, "id", "rid") == expected


@given(seeds)
def test_count_in_band_includes_boundary(spark, seed):
    left_rows = generate_events(seed, 120)
    right_rows = generate_events(seed + 1, 70)
    count_conditions = {"odd": F.expr("rid % 2 = 1")}
    counts_df = count_in_band(
        *create_join_inputs(spark, left_rows, right_rows),
        ["k"],
        "t",
        "rt",
        band_seconds=4,
        counts=count_conditions,
        slice_width=1,
    )
    expected = [
        (
            row[0],
            sum(
                rid % 2
                for delta, rid in find_candidate_matches(row, right_rows)
                if abs(delta) <= 4
            ),
        )
        for row in sorted(left_rows)
    ]
    assert to_sorted_tuples(counts_df, "id", "odd") == expected
