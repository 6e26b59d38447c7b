"""Tests for the packed as-of search, which runs once per grid timestamp."""

from glidepath.operators.packed import PackedAsof
from tests.support import physical_plan, to_sorted_tuples


def test_packed_search_avoids_overflow_checked_additions(spark):
    asof = PackedAsof(
        spark.range(23).selectExpr("1 AS k", "double(2 * id) AS offered", "id"),
        ["k"],
        "offered",
        "id",
    )
    probe_df = (
        spark.range(47)
        .selectExpr("1 AS k", "double(id) AS wanted")
        .join(asof.packs, "k")
    )
    matched_df = asof.next_within(probe_df, "wanted", 1)
    assert to_sorted_tuples(matched_df, "wanted", "offered") == [
        (n, n + n % 2 if n <= 44 else None) for n in range(47)
    ]
    search_steps = [
        line for line in physical_plan(matched_df).splitlines() if "AS _below" in line
    ]
    assert search_steps and not any(" + " in step for step in search_steps)


def test_packed_search_unpacks_only_matched_row(spark):
    asof = PackedAsof(
        spark.range(23).selectExpr("1 AS k", "double(id) AS offered", "id"),
        ["k"],
        "offered",
        "id",
    )
    probe_df = (
        spark.range(23)
        .selectExpr("1 AS k", "id - 0.5D AS wanted")
        .join(asof.packs, "k")
    )
    matched_df = asof.next_within(probe_df, "wanted", 1)
    assert to_sorted_tuples(matched_df) == [(1, n - 0.5, n, n) for n in range(23)]
    assert "] < wanted" in physical_plan(
        matched_df
    ) and "].offered < wanted" not in physical_plan(matched_df)
