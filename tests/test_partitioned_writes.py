"""Tests that partitioned writes avoid buffering each task's rows for a sort."""

import pytest

from glidepath.operators.grid import build_time_grid
from glidepath.sources.scratch import materialize
from glidepath.sources.stored import StoredTable
from glidepath.streaming.feeds import replay_as_stream
from tests.support import assert_same_rows, table


@pytest.fixture
def rows(spark):
    """Return a DataFrame in a new session with no runtime config overrides."""
    return (
        spark.newSession().range(0, 600, 1, 1).selectExpr("string(id % 6) AS k", "id")
    )


def get_last_write_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def test_stored_table_is_written_without_sort(spark, rows, tmp_path):
    stored_table = StoredTable(rows.sparkSession, str(tmp_path), ["k"])
    stored_table.replace(rows, map(str, range(6)))
    assert (
        "Sort" not in get_last_write_plan(spark) and stored_table.read().count() == 600
    )


def test_rows_stay_ordered_when_partitions_exceed_open_file_limit(rows, tmp_path):
    many_keys_df = rows.selectExpr("string(id % 20) AS k", "-id AS v")
    StoredTable(rows.sparkSession, str(tmp_path), ["k"], csv=True).replace(
        many_keys_df, map(str, range(20)), order=["v"]
    )
    for k in range(20):
        (file,) = (tmp_path / f"k={k}").glob("*.csv")
        assert list(map(int, file.read_text().split()[1:])) == sorted(
            -n for n in range(k, 600, 20)
        )


def test_time_grid_generates_at_most_one_million_rows_per_task(spark):
    spans_df = table(
        spark,
        "k int, first timestamp_ntz, last timestamp_ntz",
        [(k, 1, 100_000) for k in range(1_000)],
    )
    assert (
        build_time_grid(spans_df, "first", "last", 1, "ts").rdd.getNumPartitions()
        >= 100
    )


def test_stream_replay_is_written_without_sort(spark, rows):
    replay_as_stream(rows, ["id"])
    assert "Sort" not in get_last_write_plan(spark)


def test_partitioned_materialization_is_written_without_sort(spark, rows):
    materialized_df = materialize(rows, "rows", ["k"])
    assert "Sort" not in get_last_write_plan(spark) and materialized_df.count() == 600


def test_evenly_spaced_timestamps_compress_to_under_one_byte_each(spark, tmp_path):
    timestamps_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "'a' AS k",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00.000001' + id * INTERVAL '30' SECOND AS ts",
    )
    stored_table = StoredTable(spark, str(tmp_path), ["k"])
    stored_table.replace(timestamps_df, ["a"])
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert_same_rows(stored_table.read(), timestamps_df)
