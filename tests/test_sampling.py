"""Tests for sampling a fixed number of rows per key from a large table."""

import pytest

from glidepath.functions.draws import uniform_draw
from glidepath.operators import per_key
from glidepath.operators.per_key import sample_per_key, top_per_key
from tests.support import to_sorted_tuples


def test_sampling_prefilters_rows_before_ranking(spark, monkeypatch):
    monkeypatch.setattr(per_key, "top_per_key", lambda df, *_: df)
    candidates_df = sample_per_key(
        spark.range(100_000).selectExpr("id % 2 AS k", "id"), ["k"], ["id"], 10, 7, "n"
    )
    assert 20 <= candidates_df.count() < 100


@pytest.mark.parametrize("count", [1, 10])
def test_sample_matches_full_ranking_with_rare_keys_null_keys_and_duplicates(
    spark, count
):
    unique_df = spark.range(3_000).selectExpr(
        "CASE WHEN id < 3 THEN 'rare' WHEN id > 99 THEN 'hot' END AS k", "id"
    )
    df = unique_df.union(unique_df)
    expected_df = top_per_key(
        df, ["k"], [uniform_draw(7, "examples", "k", "id"), "id"], count, "n"
    )
    assert to_sorted_tuples(
        sample_per_key(df, ["k"], ["id"], count, 7, "n")
    ) == to_sorted_tuples(expected_df)
