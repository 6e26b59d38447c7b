"""Check that sort stages scale their task count with input size and run separately from scan stages."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from glidepath.functions.times import time_literal
from glidepath.operators import grid
from glidepath.operators.joins import lookup_join
from glidepath.plans.batches import merge_batches
from glidepath.plans.run import Run
from glidepath.plans.scope import Scope
from glidepath.settings import DEFAULTS
from glidepath.spec import LANDING_TIME
from tests.support import table


def rows_per_task(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_overlapping_batches_are_merged_in_tasks_of_bounded_size(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    airport = Run.open(session, awkward_dir).scope.airports[0]
    airport = replace(
        airport,
        end_time=airport.start_time + timedelta(days=3),
        batch_days=2,
        overlap_days=1,
    )
    scope, (_, later_batch) = Scope(session, [airport]), airport.batches()
    overlap_ts = time_literal(later_batch.start_time)
    flights_df = (
        session.range(300_000)
        .selectExpr("string(id) AS gufi")
        .withColumns({"ts": overlap_ts, LANDING_TIME: overlap_ts})
    )
    merged_df = merge_batches(
        flights_df.crossJoin(scope.batches().settings()), scope, DEFAULTS
    )
    partition_sizes = rows_per_task(merged_df)
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 125_000
    assert merged_df.filter(F.col("batch_start") != overlap_ts).isEmpty()


def test_large_grid_update_join_is_spread_across_tasks_despite_key_skew(
    spark, monkeypatch
):
    session, joined_dfs = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spans_df = table(
        session,
        "k int, first timestamp_ntz, last timestamp_ntz",
        [(k, 1, 40_000) for k in range(1_000)],
    )
    updates_df = session.range(0, 100_000, 1, 4).selectExpr(
        "int(if(id % 3 = 0, id % 1000, 0)) AS k",
        "TIMESTAMP_NTZ '2024-03-10' + id * INTERVAL '1' SECOND AS t",
        "id",
    )
    monkeypatch.setattr(
        grid,
        "lookup_join",
        lambda *args, **kwargs: joined_dfs.append(lookup_join(*args, **kwargs))
        or joined_dfs[0],
    )
    grid.forward_fill_on_grid(
        spans_df,
        updates_df.withColumn("v", F.col("id")),
        ["k"],
        "first",
        "last",
        1,
        "t",
        "id",
    )
    partition_sizes = rows_per_task(joined_dfs[0])
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 15_000
