"""Tests for per-key aggregations, joins, encodings and audits."""

import pytest
from pyspark.sql import functions as F

from glidepath.operators.audits import (
    compute_filter_attrition,
    compute_mismatch_rate,
    table_profile,
)
from glidepath.operators.encoding import CategoryVocabulary, add_group_mean
from glidepath.operators.joins import left_join_with_suffixes, lookup_join
from glidepath.operators.per_key import (
    collapse_duplicates,
    column_minima,
    deduplicate_by_key,
    sample_per_key,
)
from tests.support import table, to_sorted_tuples

NAN = float("nan")


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        ("first", [("a", 1, None), ("b", 3, "y"), ("c", 4, "z")]),
        ("last", [("a", 2, "x"), ("b", 3, "y"), ("c", 4, "z")]),
        ("unrepeated", [("c", 4, "z")]),
    ],
)
def test_deduplication_preserves_whole_rows_for_each_keep_policy(spark, keep, expected):
    rows = [("a", 2, "x"), ("a", 1, None), ("b", 3, "y"), ("b", 3, "y"), ("c", 4, "z")]
    assert (
        to_sorted_tuples(
            deduplicate_by_key(
                table(spark, "k string, n int, v string", rows), ["k"], "n", keep
            )
        )
        == expected
    )


def test_collapse_duplicates_distinguishes_keys_and_empty_strings_from_nulls(spark):
    df = table(
        spark,
        "n int, k string, v string",
        [(2, "a", None), (1, "a", None), (3, "a", ""), (4, "b", None)],
    )
    assert to_sorted_tuples(collapse_duplicates(df, "n"), "n", "copies") == [
        (1, 2),
        (3, 1),
        (4, 1),
    ]


def test_column_minima_are_independent_and_ignore_nan(spark):
    df = table(
        spark,
        "k string, a int, b double",
        [("x", 1, 9.0), ("x", 2, 3.0), ("y", None, NAN)],
    )
    assert to_sorted_tuples(column_minima(df, ["k"])) == [
        ("x", 1, 3.0),
        ("y", None, None),
    ]


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "id < 3 AS k")
    first, second = (
        to_sorted_tuples(sample_per_key(input_df, ["k"], ["id"], 10, 7, "n"))
        for input_df in (df, df.repartition(5))
    )
    assert first == second
    assert sorted((k, n) for _, k, n in first) == [(False, n) for n in range(1, 11)] + [
        (True, n) for n in (1, 2, 3)
    ]


def test_join_suffixes_only_overlapping_columns(spark):
    left_df = table(spark, "k int, v int, a int", [(1, 2, 3)])
    right_df = table(spark, "k int, v int, b int", [])
    assert left_join_with_suffixes(left_df, right_df, ["k"], ("_l", "_r")).columns == [
        "k",
        "v_l",
        "a",
        "v_r",
        "b",
    ]


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(table(spark, "k int", []), table(spark, "k bigint", []), ["k"])


def test_categories_are_indexed_in_code_point_order_per_key(spark):
    values = ["b", "B", "abcd", "abcde", "abcdd", "～", "\U0001f6ec", " b"]
    train_df = table(
        spark,
        "k string, v string",
        [("x", value) for value in [*values, *values, None]] + [("y", "b")],
    )
    df = table(
        spark,
        "k string, v string",
        [("x", value) for value in values] + [("y", "B"), ("z", "b")],
    )
    vocabulary = CategoryVocabulary(train_df, ["k"], ["v"])
    encoded_df = vocabulary.add_width(
        vocabulary.add_slot(df, "v", "slot"), "v", "width"
    )
    known_rows = [
        ("x", value, index, len(values)) for index, value in enumerate(sorted(values))
    ]
    assert to_sorted_tuples(encoded_df, "k", "v", "slot", "width") == [
        *known_rows,
        ("y", "B", None, 1),
        ("z", "b", None, 0),
    ]


def test_unseen_or_null_group_falls_back_to_per_key_mean(spark):
    schema = "k int, g string, y double"
    train_df = table(
        spark, schema, [(1, "p", 10.0), (1, "p", 20.0), (1, None, 60.0), (1, "q", None)]
    )
    df = table(
        spark, schema, [(1, None, 0.0), (1, "p", 0.0), (1, "q", 0.0), (2, "p", 0.0)]
    )
    means = to_sorted_tuples(
        add_group_mean(df, train_df, ["k"], ["g"], "y", "mean"), "k", "g", "mean"
    )
    assert means == [(1, None, 30), (1, "p", 15), (1, "q", 30), (2, "p", None)]


def test_two_nulls_count_as_mismatch(spark):
    df = table(
        spark,
        "a string, b string",
        [("5", "5"), ("5", "05"), (None, "5"), (None, None)],
    )
    assert to_sorted_tuples(compute_mismatch_rate(df, [], "a", "b")) == [(4, 3, 2, 75)]


def test_audits_avoid_division_by_zero_on_empty_table(spark):
    empty_df = table(spark, "name string, kept int", []).withColumn("seen", F.lit(1))
    assert to_sorted_tuples(table_profile(empty_df)) == [(0, 3, 0, 0)]
    assert to_sorted_tuples(
        compute_filter_attrition(empty_df, [], {"filter": ("seen", "kept")})
    ) == [(1, "filter", 0, 0, None)]
