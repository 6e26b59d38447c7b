from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from glidepath.functions.categories import lookup_constant, literal_category_index
from glidepath.functions.columns import bin_start
from glidepath.functions.draws import cutoff_split, portable_draw, uniform_draw
from glidepath.functions.geo import great_circle_km
from glidepath.functions.missing import blank_to_null
from glidepath.functions.times import (
    add_seconds,
    ceil_time,
    floor_time,
    operational_date,
    seconds_between,
    time_sql,
    times_within_tolerance,
)
from glidepath.models.encoder import FeatureEncoder
from glidepath.spec import TEXT, Encoding, Input, InputSpec
from tests.support import timestamp_at, table


def evaluate(spark, expression, schema, rows):
    return [
        value for (value,) in table(spark, schema, rows).select(expression).collect()
    ]


def test_seconds_between_is_unaffected_by_session_dst_gap(spark):
    rows = [(-1800, 3600.5), (3600.000001, 0), (0, None)]
    seconds = evaluate(
        spark, seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows
    )
    assert seconds == [5400.5, -3600.000001, None]


def test_add_seconds_rounds_to_nearest_microsecond(spark):
    rows = [(0, 3600.0000006), (0, -0.0000004), (0, None)]
    timestamps = evaluate(
        spark, add_seconds("t", F.col("s")), "t timestamp_ntz, s double", rows
    )
    assert timestamps == [timestamp_at(3600.000001), timestamp_at(0), None]


def test_times_within_tolerance_includes_boundary(spark):
    rows = [(0, 600), (0, -600), (0, 600.000001), (0, None)]
    within_tolerance = evaluate(
        spark,
        times_within_tolerance("a", "b", 600),
        "a timestamp_ntz, b timestamp_ntz",
        rows,
    )
    assert within_tolerance == [True, True, False, False]


def test_floor_and_ceil_time_round_to_interval_boundaries(spark):
    bounds = F.array(floor_time("t", 30), ceil_time("t", 30))
    rows = [(30,), (30.000001,), (datetime(1969, 12, 31, 23, 59, 59),)]
    assert evaluate(spark, bounds, "t timestamp_ntz", rows) == [
        [timestamp_at(30), timestamp_at(30)],
        [timestamp_at(30), timestamp_at(60)],
        [datetime(1969, 12, 31, 23, 59, 30), datetime(1970, 1, 1)],
    ]


@pytest.mark.parametrize(
    ("utc", "expected"),
    [
        (datetime(2020, 3, 8, 8, 59, 59), date(2020, 3, 7)),
        (datetime(2020, 3, 8, 9), date(2020, 3, 8)),
        (datetime(2020, 11, 1, 9, 59, 59), date(2020, 10, 31)),
        (datetime(2020, 11, 1, 10), date(2020, 11, 1)),
    ],
)
def test_operational_day_starts_at_4am_local_on_both_dst_transitions(
    spark, utc, expected
):
    date_expr = operational_date("t", F.lit("America/Chicago"), 4)
    assert evaluate(spark, date_expr, "t timestamp_ntz", [(utc,)]) == [expected]


def test_time_sql_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        time_sql(datetime(2024, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize("draw", [uniform_draw, portable_draw])
def test_draws_are_uniform_and_independent_across_purposes_and_seeds(spark, draw):
    base_draw = draw(1, "split", "id")
    other_purpose_draw = draw(1, "sample", "id")
    other_seed_draw = draw(2, "split", "id")
    statistics = [
        F.min(base_draw),
        F.max(base_draw),
        F.avg(base_draw),
        F.corr(base_draw, other_purpose_draw),
        F.corr(base_draw, other_seed_draw),
    ]
    assert spark.range(20_000).select(*statistics).first() == pytest.approx(
        (0, 1, 0.5, 0, 0), abs=0.03
    )


def test_cutoff_split_assigns_boundary_to_test_and_nulls_to_train(spark):
    rows = [(-0.000001, 0), (0, 0), (None, 0), (5, None)]
    splits = evaluate(
        spark, cutoff_split("t", "c"), "t timestamp_ntz, c timestamp_ntz", rows
    )
    assert splits == ["train", "test", "train", "train"]


def test_blank_to_null_replaces_only_empty_strings_spaces_and_null_markers(spark):
    rows = [("",), ("  ",), ("\t",), (" a ",), ("N/A",), (None,)]
    assert evaluate(spark, blank_to_null("v", ["N/A"]), "v string", rows) == [
        None,
        None,
        "\t",
        " a ",
        None,
        None,
    ]


def test_unknown_category_encodes_as_zero_vector(spark):
    df = table(spark, "v string", [("02",), ('5"',), ("2",), (None,)])
    categories = ["02", '5"']
    encoder = FeatureEncoder(
        InputSpec((Input("v", TEXT, encoding=Encoding.LEARNED),)),
        [],
        {"v": categories},
        {},
    )
    encoded_df = df.withColumn(
        "v_slot", literal_category_index(categories, "v")
    ).select(encoder.vector())
    assert [vector.toArray().tolist() for (vector,) in encoded_df.collect()] == [
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_lookup_constant_returns_value_at_index(spark):
    lookup_expr = lookup_constant([["a"], [], ["a"]], "array<string>", F.col("n"))
    assert evaluate(spark, lookup_expr, "n int", [(0,), (1,), (2,), (None,)]) == [
        ["a"],
        [],
        ["a"],
        None,
    ]


def test_bin_start_rounds_negative_values_down(spark):
    assert evaluate(
        spark, bin_start("v", 600), "v double", [(-0.5,), (0.0,), (599.9,), (600.0,)]
    ) == [-600, 0, 0, 600]


def test_great_circle_distances(spark):
    rows = [(0.0, 0.0), (0.0, 180.0), (90.0, 0.0), (None, 0.0)]
    distance = great_circle_km((F.lit(0.0), F.lit(0.0)), ("lat", "lon"))
    assert evaluate(spark, distance, "lat double, lon double", rows) == pytest.approx(
        [0, 20015.087, 10007.543, None]
    )
