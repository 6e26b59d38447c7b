"""Tests for the input spec, spec-driven validation and imputation, and run settings."""

import json
from dataclasses import asdict, replace
from datetime import date, datetime
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from glidepath.plans.features import fill_missing
from glidepath.plans.guards import (
    has_core_inputs,
    with_validated_prediction,
    with_rejection_reason,
)
from glidepath.plans.run import Run
from glidepath.settings import DEFAULTS
from glidepath.sources.tables import Sources
from glidepath.spec import LANDING_SPEC, NUMBER, TEXT, TIME, Encoding, Input, InputSpec
from tests.support import timestamp_at, table, to_sorted_tuples

GUARDED_INPUT_SPEC = InputSpec(
    inputs=(
        Input("ts", TIME, core=True),
        Input("runway", TEXT, encoding=Encoding.KNOWN_RUNWAYS),
        Input("speed", NUMBER, limits=(0, 1000)),
    )
)


def test_spec_round_trips_through_json():
    assert (
        InputSpec.from_dict(json.loads(json.dumps(asdict(LANDING_SPEC))))
        == LANDING_SPEC
    )


def test_unknown_or_cyclic_imputation_sources_are_rejected():
    with pytest.raises(ValueError, match="not among its inputs: b"):
        InputSpec((Input("a", TIME, fill_from="b"),))
    with pytest.raises(CycleError):
        InputSpec(
            (Input("a", TIME, fill_from="b"), Input("b", TIME, fill_from="a"))
        ).fill_order()


def test_imputation_uses_previously_imputed_values_and_sets_indicator(spark):
    spec = InputSpec(
        (Input("a", NUMBER, fill_from="b"), Input("b", NUMBER, fill_value=9.0))
    )
    df = table(
        spark, "a double, b double", [(1.0, 2.0), (float("nan"), 2.0), (None, None)]
    )
    imputed_df = fill_missing(df, spec, indicators=True)
    assert to_sorted_tuples(imputed_df, "a", "b", "a_imputed") == [
        (1, 2, False),
        (2, 2, True),
        (9, 9, True),
    ]


def test_row_is_rejected_with_first_applicable_reason(spark):
    cases = [
        ((None, "99", 5.0, 1.0), "missing_core"),
        ((0, " ", -1.0, 1.0), "unknown_runway"),
        ((0, "02", 1000.5, 1.0), "invalid_input"),
        ((0, "02", 1000.0, -60.5), "out_of_range"),
        ((0, None, None, -60.0), None),
    ]
    df = table(
        spark,
        "ts timestamp_ntz, runway string, speed double, output double",
        [row for row, _ in cases],
    )
    scored_rows = with_validated_prediction(
        with_rejection_reason(df, GUARDED_INPUT_SPEC, F.lit(["02"])),
        F.col("output"),
        GUARDED_INPUT_SPEC,
    ).collect()
    assert [row.refusal for row in scored_rows] == [reason for _, reason in cases]
    assert [row.predicted_landing_time for row in scored_rows] == [None] * 4 + [
        timestamp_at(-60)
    ]


def test_allowed_values_and_limits_apply_to_any_input_type(spark):
    spec = InputSpec(
        (
            Input("ts", TIME, limits=("2024-01-01", "2024-03-11")),
            Input("carrier", TEXT, allowed=("A",)),
        )
    )
    df = table(
        spark,
        "ts timestamp_ntz, carrier string",
        [(0, "A"), (None, None), (0, "a"), (86_400, "A")],
    )
    rejection_reasons = [
        row.refusal for row in with_rejection_reason(df, spec, F.lit(["02"])).collect()
    ]
    assert rejection_reasons == [None, None, "invalid_input", "invalid_input"]


def test_missing_core_column_raises(spark):
    with pytest.raises(ValueError, match="core inputs absent from the table: ts"):
        has_core_inputs(table(spark, "speed double", []), GUARDED_INPUT_SPEC)


def test_batches_overlap_and_last_batch_extends_past_end_time(spark, awkward_dir):
    (airport,) = Sources(spark, awkward_dir).airports(["XAAA"])
    batched_airport = replace(
        airport,
        start_time=datetime(2024, 2, 1),
        end_time=datetime(2024, 2, 26),
        batch_days=10,
    )
    assert [
        (batch.start_time.day, batch.end_time.day)
        for batch in batched_airport.batches()
    ] == [(1, 12), (11, 22), (21, 27)]


def test_window_and_cutoff_accept_dates_or_datetimes(spark, awkward_dir):
    overrides = {
        "end_time": datetime(2024, 3, 11, 6),
        "test_set_start_time": date(2024, 3, 10),
    }
    (airport,) = Run.open(
        spark, awkward_dir, ["XBBB"], DEFAULTS.with_overrides(overrides)
    ).scope.airports
    assert airport.window_name == "20240308T000000_20240311T060000"
    assert airport.test_set_start_time == datetime(2024, 3, 10)


def test_unknown_parameter_is_rejected():
    assert DEFAULTS.with_overrides({"within_seconds": [5]}).within_seconds == (5,)
    with pytest.raises(ValueError, match="unknown parameter: sead"):
        DEFAULTS.with_overrides({"sead": 1})
