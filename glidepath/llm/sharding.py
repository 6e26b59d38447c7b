"""Assign rows to shards with hierarchical weighted rendezvous hashing, in plain Spark SQL.

At each level (region, rack, shard) every child draws an exponential waiting time from a hash of
the row's key and the child's name, at a rate equal to its weight, and the minimum is selected.
Draws are independent of siblings. When a shard's weight changes, rows therefore move only into or
out of the subtrees that contain it, never between two unchanged subtrees.

A *vacant* shard is a placeholder for future capacity. If a subtree selects a vacant shard, it uses
the longer waiting time of its first occupied shard instead. Rows stay distributed in proportion
to the occupied shards' weights, and activating a vacant shard moves rows only to that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import as_column
from glidepath.llm.rows import unused_column_name
from glidepath.operators.skew import hot_keys
from glidepath.session import shuffle_partitions
from glidepath.sources.scratch import materialize

LEVELS = 3

# Hash ranges per shuffle partition when assigning slots. Using several balances the load across tasks.
RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_regular_tree(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``num_shards - 1``, padding the last region with vacant shards.

    Increasing ``num_shards`` by one only ever moves rows to the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            vacant=n >= num_shards,
        )
        for n in range(math.ceil(num_shards / shards_per_region) * shards_per_region)
    ]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add each row's shard number as the column ``name``, replacing the column if it exists.

    Assignment depends only on the key and the tree, so rows with the same key, including null, share a
    shard regardless of their text. Tied draws go to the lower shard number. Empty input gives empty output.
    """
    if len({shard.number for shard in tree}) < len(tree) or all(
        shard.vacant for shard in tree
    ):
        raise ValueError("a tree needs distinct shard numbers and an occupied shard")
    if not all(0 < shard.weight < math.inf for shard in tree):
        raise ValueError("weights must be positive; mark a shard as vacant to empty it")
    # A temporary column holds the key's hash and the current subtree, identified by its lowest shard number.
    state_col = unused_column_name(df)
    seed = f"{state_col}.seed"
    level = [sorted(tree, key=lambda shard: shard.number)]
    initial_state = F.struct(
        F.xxhash64(as_column(key)).alias("seed"),
        F.lit(level[0][0].number).alias("node"),
    )
    df = df.withColumn(state_col, initial_state)
    for depth in range(LEVELS):
        when_clauses = " ".join(
            f"WHEN {node[0].number} THEN {_select_shard_sql(node, depth, seed)}"
            for node in level
        )
        df = df.withColumn(
            state_col,
            F.expr(
                f"struct({seed} AS seed, CASE {state_col}.node {when_clauses} END AS node)"
            ),
        )
        level = [
            child for node in level for child in _occupied_nodes(_children(node, depth))
        ]
    return df.withColumn(name, df[state_col]["node"]).drop(state_col)


def assign_slots(df: DataFrame, order_by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``slot``, a zero-based row number within each ``shard``, replacing the column if it exists.

    Rows are ordered by a hash of the ``order_by`` columns, giving a reproducible pseudorandom order.
    Rows that tie on those columns, including nulls, get consecutive slots. No task sorts a whole shard:
    each hash range is numbered separately and offset by the row count of the preceding ranges.
    Hot keys with too many rows for one task are salted across several.
    """
    bucket_col = unused_column_name(df)
    num_ranges = RANGES_PER_TASK * shuffle_partitions(df.sparkSession)
    order_cols = [as_column(name) for name in order_by]
    hash_input = F.struct(F.lit("slot"), *order_cols)
    sort_hash = F.xxhash64(hash_input)
    range_keys = [
        F.col("shard"),
        F.shiftright(sort_hash, 64 - num_ranges.bit_length()).alias("range"),
    ]
    if hot_hashes := list(
        hot_keys(df.select(hash_input.alias(bucket_col)), [bucket_col])
    ):
        # Materialize the nondeterministic salts so the counts and row numbers use the same values.
        bucketed_df = materialize(
            df.withColumn(
                bucket_col,
                F.struct(
                    *range_keys, *_salted_range_keys(sort_hash, hot_hashes, num_ranges)
                ),
            ),
            "dealt-ties",
        )
    else:
        bucketed_df = df.withColumn(bucket_col, F.struct(*range_keys))
    offset_col = unused_column_name(bucketed_df)
    running_count = F.sum("count").over(
        Window.partitionBy(f"{bucket_col}.shard").orderBy(bucket_col)
    )
    offsets_df = (
        bucketed_df.groupBy(bucket_col)
        .count()
        .select(bucket_col, (running_count - F.col("count")).alias(offset_col))
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy(bucket_col).orderBy(sort_hash, *order_cols)
        )
        - 1
    )
    return (
        bucketed_df.join(materialize(offsets_df, "first-slots"), bucket_col)
        .withColumn("slot", slot)
        .drop(bucket_col, offset_col)
    )


def write_shards(
    df: DataFrame, path: str, tree: Sequence[Shard], key: str = "doc_id"
) -> None:
    """Write ``df`` to a new directory as Parquet, partitioned by ``shard`` with each file sorted by ``slot``."""
    sharded_df = assign_slots(assign_shards(df, tree, key), [key])
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _salted_range_keys(
    sort_hash: Column, crowded: list[int], num_salts: int
) -> list[Column]:
    """Split ranges around each hot hash in ``crowded``, preserving sort order, and salt its rows round-robin."""
    subrange = F.aggregate(
        F.lit(crowded).cast("array<bigint>"),
        F.lit(0),
        lambda acc, hot_hash: acc
        + (sort_hash >= hot_hash).cast("int")
        + (sort_hash > hot_hash).cast("int"),
    )
    salt = F.when(
        sort_hash.isin(crowded), F.monotonically_increasing_id() % num_salts
    ).otherwise(0)
    return [subrange.alias("stretch"), salt.alias("hand")]


def _children(node: Sequence[Shard], depth: int) -> list[list[Shard]]:
    """Return a node's children. Every node is represented by the shards under it."""
    children: dict[str | int, list[Shard]] = {}
    for shard in node:
        children.setdefault(shard.path[depth], []).append(shard)
    return list(children.values())


def _occupied_nodes(nodes: Sequence[list[Shard]]) -> list[list[Shard]]:
    return [node for node in nodes if not all(shard.vacant for shard in node)]


def _least_sql(terms: Sequence[str]) -> str:
    return f"least({', '.join(terms)})" if len(terms) > 1 else f"({terms[0]})"


def _select_shard_sql(node: Sequence[Shard], depth: int, seed: str) -> str:
    candidates = [
        f"struct({_waiting_time_sql(child, depth + 1, seed)} AS time, {child[0].number} AS node)"
        for child in _occupied_nodes(_children(node, depth))
    ]
    return f"{_least_sql(candidates)}.node"


def _exponential_draw_sql(node: Sequence[Shard], depth: int, seed: str) -> str:
    path_hex = repr(node[0].path[:depth]).encode().hex()
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, X'{path_hex}'), 12) + 0.5D) / {2**52}D"
    )
    return f"-ln({uniform}) / {math.fsum(shard.weight for shard in node)}D"


def _waiting_time_sql(node: Sequence[Shard], depth: int, seed: str) -> str:
    """Build SQL for a node's draw plus the delay between its earliest child and its earliest occupied shard."""
    if not any(shard.vacant for shard in node):
        return _exponential_draw_sql(node, depth, seed)
    children = _children(node, depth)
    min_time = _least_sql(
        [_exponential_draw_sql(child, depth + 1, seed) for child in children]
    )
    min_occupied_time = _least_sql(
        [
            _waiting_time_sql(child, depth + 1, seed)
            for child in _occupied_nodes(children)
        ]
    )
    return f"{_exponential_draw_sql(node, depth, seed)} + ({min_occupied_time} - {min_time})"
