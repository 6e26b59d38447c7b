import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from glidepath.llm import queries, sharding
from glidepath.llm.sharding import (
    Shard,
    assign_shards,
    assign_slots,
    build_regular_tree,
    write_shards,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    read_stored_rows,
)

ROW_COUNT = 40_000


def collect_shard_assignments(spark, *trees):
    df = spark.range(ROW_COUNT).toDF("doc_id")
    for index, tree in enumerate(trees):
        df = assign_shards(df, tree, name=f"tree_{index}")
    return [column.to_pylist() for column in df.drop("doc_id").toArrow().columns]


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("count", [1, 2, 5, 8, 10, 11])
def test_adding_a_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(
    spark, count
):
    before, after = collect_shard_assignments(
        spark, build_regular_tree(count), build_regular_tree(count + 1)
    )
    assert all(new in (old, count) for old, new in zip(before, after, strict=True))
    assert Counter(after) == pytest.approx(
        dict.fromkeys(range(count + 1), ROW_COUNT / (count + 1)), rel=0.07
    )


def test_shard_sizes_follow_weights_and_rows_move_only_into_reweighted_subtrees(spark):
    tree = [
        replace(shard, weight=1 + shard.number % 3) for shard in build_regular_tree(12)
    ]
    reweighted_tree = [replace(tree[0], weight=6), *tree[1:]]
    before, after = collect_shard_assignments(spark, tree, reweighted_tree)
    total_weight = sum(shard.weight for shard in reweighted_tree)
    assert Counter(after) == pytest.approx(
        {s.number: ROW_COUNT * s.weight / total_weight for s in reweighted_tree},
        rel=0.1,
    )
    for old, new in {
        (tree[old], tree[new])
        for old, new in zip(before, after, strict=True)
        if old != new
    }:
        divergence_depth = next(
            depth for depth in range(3) if old.path[depth] != new.path[depth]
        )
        assert new.path[: divergence_depth + 1] == tree[0].path[: divergence_depth + 1]


def test_writes_all_edge_case_rows_with_contiguous_slots(spark, tmp_path):
    docs_df = make_documents(
        spark, [*make_edge_case_rows(), *((n, "same") for n in range(200))]
    )
    write_shards(docs_df, str(tmp_path / "shards"), build_regular_tree(3))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(stored_df.collect())
    assert to_multiset(stored_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assert (
        stored_df.select("doc_id", "shard").distinct().count()
        == stored_df.select("doc_id").distinct().count()
    )
    assert assign_slots(
        assign_shards(make_documents(spark, []), build_regular_tree(3))
    ).isEmpty()


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_hot_key_is_split_across_tasks_without_changing_slots(
    spark, monkeypatch, hot_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 3 * ROW_COUNT, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id"
    )
    sharded_df = assign_shards(skewed_df, build_regular_tree(3))
    slot_assignments = (
        assign_slots(sharded_df).withColumn("task", F.spark_partition_id()).collect()
    )
    assert_contiguous_slots(slot_assignments)
    assert max(Counter(row.task for row in slot_assignments).values()) < ROW_COUNT / 4
    monkeypatch.setattr(sharding, "hot_keys", lambda *_: {})
    assert to_multiset(row[:-1] for row in slot_assignments) == to_multiset(
        assign_slots(sharded_df)
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a"), Shard(0, "b", "b")]]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), tree)


def test_document_shards_query_returns_metadata_and_shard_for_every_document(
    spark, sample_dir
):
    rows = queries.document_shards(spark, sample_dir).collect()
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in documents
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
