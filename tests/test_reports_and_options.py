"""Tests for the reports that queries log and the parameters that affect query results."""

import logging
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from glidepath.jobs import engineer
from glidepath.queries import (
    cleaning,
    errors,
    errors_sql,
    extracts,
    extracts_sql,
    runways,
    timelines,
    timelines_sql,
)
from glidepath.settings import DEFAULTS
from glidepath.spec import BEST_TIME, METERED_RUNWAY, PREDICTED_RUNWAY
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def reported(caplog):
    """Return a function that parses a logged report, given its title, into one dict of strings per row."""
    caplog.set_level(logging.INFO, "glidepath.report")

    def parse_report(title):
        lines = (
            line.removeprefix(f"{title}: ")
            for line in caplog.messages
            if line.startswith(f"{title}: ")
        )
        return [dict(cell.split("=") for cell in line.split()) for line in lines]

    return parse_report


def test_snapshot_job_reports_coverage_mismatches_and_size(
    spark, awkward_dir, reported, caplog
):
    snapshots_df = engineer.build_snapshot_table(spark, awkward_dir, airports=["XAAA"])
    mismatch_expr = f"count_if(({PREDICTED_RUNWAY} = {METERED_RUNWAY}) IS NOT TRUE)"
    total, predicted, mismatched = snapshots_df.selectExpr(
        "count(*)", f"count({PREDICTED_RUNWAY})", mismatch_expr
    ).first()
    non_null_counts = {
        row["column_name"]: int(row["filled_rows"])
        for row in reported("runway coverage")
    }
    assert (
        0
        < predicted
        == non_null_counts[PREDICTED_RUNWAY]
        < non_null_counts["matched_lookahead"]
        < total
    )
    assert [
        int(row["differing_rows"])
        for row in reported("predicted against metered runway")
    ] == [mismatched]
    assert f"size of the snapshots table: rows={total} " in caplog.text


@pytest.mark.parametrize(
    ("query", "title", "column"),
    [
        (runways.score_runway_model, "runway predictions", PREDICTED_RUNWAY),
        (timelines.asof_lookahead_features, "runway features", "matched_lookahead"),
    ],
)
def test_match_rate_is_reported(spark, awkward_dir, reported, query, title, column):
    total, matched = (
        query(spark, awkward_dir).agg(F.count("*"), F.count(column)).first()
    )
    (report,) = reported(title)
    assert list(map(float, report.values())) == [
        total,
        matched,
        round(100 * matched / total, 2),
    ]


def test_rows_without_core_inputs_are_reported(spark, awkward_dir, reported):
    rows_after = cleaning.drop_missing_core_inputs(spark, awkward_dir).count()
    report = reported("core inputs")
    rows_before, rows_removed = (
        sum(int(row[name]) for row in report)
        for name in ("rows_before", "rows_removed")
    )
    assert rows_removed > 0 and rows_before - rows_removed == rows_after


def test_source_priority_determines_best_estimate(spark, awkward_dir):
    settings = replace(
        DEFAULTS,
        priority_once_tracked=("tfms_eta",),
        priority_before_tracked=("arrival_runway_eta",),
    )
    sql = f"""
    SELECT t.* REPLACE (CASE WHEN ts >= time_first_tracked THEN tfms_eta ELSE arrival_runway_eta END AS {BEST_TIME})
    FROM ({timelines_sql.ESTIMATE_TIMELINE}) t LEFT JOIN ({extracts_sql.FIRST_TRACKED}) USING (airport_icao, gufi)
    """
    assert_same_rows(
        timelines.best_estimate_timeline(spark, awkward_dir, settings),
        run_sql(awkward_dir, sql),
    )


def test_multi_day_chunks_match_aggregated_daily_chunks(spark, awkward_dir):
    sql = f"""
    SELECT airport_icao, time_bucket(INTERVAL 2 DAYS, daily.chunk_start, start_time) AS chunk_start, gufi,
        min(time_first_tracked) AS time_first_tracked, sum(message_count)::BIGINT AS message_count
    FROM ({extracts_sql.FIRST_TRACKED_BY_DAY}) daily JOIN airports USING (airport_icao) GROUP BY 1, 2, 3
    """
    assert_same_rows(
        extracts.extract_in_day_chunks(spark, awkward_dir, chunk_days=2),
        run_sql(awkward_dir, sql),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (errors.baseline_lookahead_report, errors_sql.BASELINE_ERROR_BY_LOOKAHEAD),
        (errors.feed_error_by_lookahead, errors_sql.FEED_ERROR_BY_LOOKAHEAD),
        (errors.approx_error_quantiles, errors_sql.FEED_ERROR_BY_LOOKAHEAD),
        (errors.percent_within_by_lookahead, errors_sql.WITHIN_BY_LOOKAHEAD),
    ],
    ids=["baseline", "feed", "sketched", "within"],
)
def test_wider_bins_match_aggregated_default_bins(spark, awkward_dir, query, sql):
    bins_df = (
        query(spark, awkward_dir, bin_seconds=1800)
        .groupBy("bin_lower")
        .agg(F.sum("num_samples").alias("n"))
    )
    select_clause = "SELECT (floor(b.bin_lower / 1800) * 1800)::BIGINT AS bin_lower, sum(num_samples)::BIGINT AS n"
    assert_same_rows(
        bins_df, run_sql(awkward_dir, f"{select_clause} FROM ({sql}) b GROUP BY 1")
    )
