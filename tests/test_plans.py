"""Tests for physical plans: predicate pushdown, column pruning, shuffles and skew handling."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from glidepath.jobs import engineer, engineer_sql
from glidepath.operators import joins, skew
from glidepath.operators.asof import asof_join
from glidepath.operators.grid import forward_fill_on_grid
from glidepath.operators.joins import (
    join_dimension,
    left_join_with_suffixes,
    lookup_join,
    skew_inner_join,
)
from glidepath.operators.ordered import number_in_time_order, forward_fill_updates
from glidepath.plans.run import Run
from glidepath.queries import cleaning, errors, extracts, features, runways, timelines
from glidepath.settings import DEFAULTS
from glidepath.sources.schemas import FACT_TABLES
from glidepath.sources.tables import Sources
from glidepath.streaming.feeds import replay_as_stream
from tests.support import assert_same_rows, physical_plan, run_sql, table
from tests.test_queries_against_sql import REFERENCE_SQL

ROW_COUNT = 120_000


@pytest.fixture
def as_if_large(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_skewed_feed(spark, flood: bool):
    """Create a feed where a third of the rows share one hot key. If ``flood`` is set, they are exact duplicates."""
    id_expr = "if(id % 3 = 0, 0, id)" if flood else "id"
    time_expr = f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 20 SECONDS * {id_expr}"
    key_expr = "if(id % 3 = 0, -1, id div 30)"
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        f"{key_expr} AS k", f"{id_expr} AS id", f"{time_expr} AS t"
    )


def joined_as_of(rows):
    return asof_join(
        rows, rows.toDF("k", "rid", "rt"), ["k"], "t", "rt", tie_break="rid"
    )


def numbered(rows):
    return number_in_time_order(rows, ["k"], "t", "id", "n")


def carried_forward(rows):
    return forward_fill_updates(
        rows.withColumn("v", F.col("id")), ["k"], "t", "id", ["v"]
    )


def looked_up(rows):
    return lookup_join(rows, rows.groupBy("k").agg(F.min("t").alias("first")), ["k"])


def paired_on_the_left(rows):
    return left_join_with_suffixes(
        rows, rows.select("k").distinct(), ["k"], ("_a", "_b")
    )


def paired_on_the_right(rows):
    return left_join_with_suffixes(
        rows.select("k").distinct(), rows, ["k"], ("_a", "_b")
    )


@pytest.mark.parametrize("flood", [False, True], ids=["hot key", "flood of copies"])
@pytest.mark.parametrize(
    "operator",
    [
        joined_as_of,
        numbered,
        carried_forward,
        looked_up,
        paired_on_the_left,
        paired_on_the_right,
    ],
)
def test_hot_key_is_distributed_across_tasks(as_if_large, operator, flood):
    result = (
        operator(create_skewed_feed(as_if_large, flood))
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert result["task"].to_pandas().value_counts().max() < ROW_COUNT / 5


def test_streaming_duplicates_are_distributed_across_tasks(as_if_large, tmp_path):
    skewed_df = create_skewed_feed(as_if_large, flood=True)
    joined_df = lookup_join(
        replay_as_stream(skewed_df, ["id"], deliveries=1),
        skewed_df.select("k").distinct(),
        ["k"],
        spread_by="t",
    )
    writer = joined_df.withColumn("task", F.spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "rows"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    rows_per_task = [
        count
        for _, count in as_if_large.read.parquet(str(tmp_path / "rows"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == ROW_COUNT and max(rows_per_task) < ROW_COUNT / 5


def test_skew_join_matches_inner_join_when_both_sides_are_skewed(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    left_df = as_if_large.range(0, 90, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, nullifzero(id % 7)) AS k", "id"
    )
    right_df = left_df.toDF("k", "other")
    assert_same_rows(
        skew_inner_join(left_df, right_df, ["k"]), left_df.join(right_df, "k")
    )


def test_fact_table_scan_counts_are_bounded(as_if_large, sample_dir):
    """Each scan, including hot-key sampling, runs as a single task that increments the table's accumulator."""
    scan_counters = {
        name: as_if_large.sparkContext.accumulator(0) for name in FACT_TABLES
    }

    class ScanCountingSources(Sources):
        def table(self, name):
            df = super().table(name)
            counter = scan_counters.get(name)

            def count_scan(batches):
                counter.add(1)
                yield from batches

            return df.coalesce(1).mapInArrow(count_scan, df.schema) if counter else df

    as_if_large.conf.set("spark.sql.shuffle.partitions", "4")
    training_df = engineer.build_training_table(
        as_if_large, ScanCountingSources(as_if_large, sample_dir)
    )
    scan_counts = {name: counter.value for name, counter in scan_counters.items()}
    assert (
        0 < scan_counts.pop("flight_messages") <= 3 and max(scan_counts.values()) <= 2
    )
    assert_same_rows(
        training_df.drop("train_sample"),
        run_sql(sample_dir, engineer_sql.TRAINING_TABLE),
    )


def test_stored_query_scans_feed_once_for_all_airports(as_if_large, sample_dir):
    plan = physical_plan(extracts.extract_with_stored_query(as_if_large, sample_dir))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "metering_messages" in line
    )
    assert "GreaterThanOrEqual(ts," in scan


def test_single_day_run_selects_only_runway_features_for_its_flights(spark, sample_dir):
    single_day_params = replace(
        DEFAULTS, start_time=datetime(2024, 3, 1), end_time=datetime(2024, 3, 2)
    )
    run = Run.open(spark, sample_dir, parameters=single_day_params)
    features_df = run.own_runway_features()
    assert 0 < features_df.count() < run.sources.table("runway_features").count() / 10
    assert features_df.join(
        run.flights, ["airport_icao", "gufi"], "left_anti"
    ).isEmpty()


def test_year_long_span_is_split_across_tasks(as_if_large):
    year_seconds = 365 * 86_400
    spans_df = table(
        as_if_large,
        "k int, first timestamp_ntz, last timestamp_ntz",
        [(1, -year_seconds, 0)],
    )
    updates_df = table(
        as_if_large, "k int, t timestamp_ntz, id int, v int", [(1, -60, 1, 7)]
    )
    grid_df = forward_fill_on_grid(
        spans_df, updates_df, ["k"], "first", "last", 30, "t", "id"
    )
    task_stats = (
        grid_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.count("v"))
        .collect()
    )
    _, row_counts, non_null_counts = zip(*task_stats, strict=True)
    assert (sum(row_counts), sum(non_null_counts)) == (year_seconds // 30 + 1, 3)
    assert max(row_counts) < 0.7 * sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, how):
    skewed_df = create_skewed_feed(as_if_large, flood=True).withColumn(
        "k", F.expr("if(id % 4 = 1, NULL, k)")
    )
    lookup_df = as_if_large.range(-2, 4000).selectExpr(
        "floor(id / 2) AS k", "id AS value"
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["k"], how)
    assert "SPARK_PARTITION_ID" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))


@pytest.mark.parametrize(("limit", "broadcast"), [(1 << 20, True), (10, False)])
def test_dimension_is_broadcast_only_below_size_threshold(
    as_if_large, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    fact_df = create_skewed_feed(as_if_large, flood=False)
    dimension_df = as_if_large.range(-1, 50).selectExpr("id AS k", "id AS value")
    joined_df = join_dimension(fact_df, dimension_df, ["k"])
    assert ("BroadcastExchange" in physical_plan(joined_df)) == broadcast
    assert_same_rows(joined_df, fact_df.join(dimension_df, "k", "left"))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.join_summaries_to_landings,
        errors.feed_error_metrics,
        extracts.extract_route_history,
        features.model_feature_table,
        runways.metering_runway_probabilities,
        timelines.asof_lookahead_features,
        timelines.asof_nearest_track,
    ],
)
def test_plans_for_large_skewed_tables_match_reference_sql(
    as_if_large, awkward_dir, monkeypatch, query
):
    as_if_large.conf.set("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda spark: 500)
    assert_same_rows(
        query(as_if_large, awkward_dir), run_sql(awkward_dir, REFERENCE_SQL[query])
    )


def test_extract_pushes_down_filters_and_prunes_columns(as_if_large, sample_dir):
    plan = physical_plan(
        Run.open(as_if_large, sample_dir, ["XQVA"]).extract("flow_estimates")
    )
    (scan,) = (line for line in plan.splitlines() if "FileScan" in line)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", scan)[1]
    for condition in (
        "EqualTo(last_update_source,TFM)",
        "EqualTo(arrival_aerodrome_icao_name,XQVA)",
        "OrEqual(ts,",
    ):
        assert condition in pushed_filters
    assert "route_text" not in scan and "hashpartitioning" not in plan


def test_training_table_is_not_shuffled_after_grid_explode(as_if_large, awkward_dir):
    plan = physical_plan(Run.open(as_if_large, awkward_dir).training_table())
    post_explode_plan = plan[: plan.index("Generate explode")]
    assert not any(
        operator in post_explode_plan for operator in ("Exchange", "Sort", "Join")
    )
    assert "SinglePartition" not in plan and "track_messages" not in plan
