"""Jaccard similarity join on document word shingles, using MinHash LSH banding.

1. Compute a fingerprint of each text's shingle set and a hash for each band of its MinHash signature.
2. Collapse texts with identical sets into one node. Shuffle nodes by band hash; any two that share
   a bucket are a candidate pair.
3. Partition candidates into blocks of bounded size, co-locating neighbours. Each pair of blocks that
   shares a bucket forms a *tile*, in which one task verifies candidates on their full shingle sets.

A bucket with thousands of near-duplicates therefore costs each node one row per block, not per pair.
When only clusters are needed, candidates that are already connected skip verification, so a group of
near-duplicates costs a few tiles per block regardless of its size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import (
    Columns,
    flatten_bytes,
    map_batches,
    map_groups,
    matrix_to_list_array,
    lengths_to_offsets,
    to_padded_matrix,
    run_starts,
    slice_batch,
)
from glidepath.llm.hashing import hash_shingles, hash_words, mix64
from glidepath.llm.links import (
    FINDINGS_SCHEMA,
    LinkAccumulator,
    connected_components,
    build_distinct_nodes,
    assign_clusters,
)
from glidepath.llm.rows import ROW_KEY_TYPE, row_key, unused_column_name
from glidepath.operators.joins import lookup_join
from glidepath.sources.scratch import Materializer, materialize, workspace

# Minimum size a text counts for when filling a block, which bounds the number of pairs in a tile.
LEAST_TEXT_BYTES = 1024

# A Verifier maps tile assignments to findings. A LinkSearch derives those assignments from the shared buckets.
Verifier = Callable[[DataFrame], DataFrame]
LinkSearch = Callable[[DataFrame, int, Verifier, Materializer], DataFrame]


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts are linked when the Jaccard similarity of their shingle sets is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, which rises with similarity.
    ``max_hashes`` caps the signature length, and ``block_bytes`` is the target text size per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "shingles need a word, the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximizing rows at the target recall to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def jaccard_classes(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows linked directly, including exact duplicates. ``class_id`` is
    the smallest id in the row's connected component; it is null only if all of those ids are null.

    A text shorter than a shingle counts as one shingle. A text without words, such as the empty string,
    links only to its exact duplicates, and a null text never links. Texts are not truncated, and the
    threshold is inclusive. Repeated rows are treated like any other duplicates. Empty input returns
    no rows, and extra columns are ignored.
    """
    return _cluster_documents(docs, similarity, _find_all_links).select(
        F.col("id").alias("doc_id"), "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each ``jaccard_classes`` cluster, preserving all columns."""
    key = unused_column_name(docs)
    canonical_keys = (
        _cluster_documents(docs, similarity, _find_connecting_links)
        .select(F.col("class_row").alias(key))
        .distinct()
    )
    # An inner join reuses the dropDuplicates shuffle. A semi-join would be pushed down below it.
    return (
        docs.withColumn(key, row_key())
        .dropDuplicates([key])
        .join(canonical_keys, key)
        .drop(key)
    )


def _cluster_documents(
    docs: DataFrame, similarity: JaccardConfig, find_links: LinkSearch
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").alias("id"),
        row_key().alias("row"),
        F.col("text").cast("binary"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, row {ROW_KEY_TYPE}, content binary, bytes bigint, bands array<bigint>"
    with workspace(docs.sparkSession, "jaccard") as store:
        members = store(
            map_batches(
                texts,
                partial(_compute_signatures, similarity, similarity.banding()),
                schema,
            )
        )
        nodes = store(build_distinct_nodes(members, "bytes", "bands"))

        def verify_candidates(assignments: DataFrame) -> DataFrame:
            assignments = store(assignments)
            assigned_nodes = nodes.join(assignments, "node", "left_semi").select(
                "first.row", "node", "copies", "bands"
            )
            candidates = (
                texts.select("row", "text")
                .join(store(assigned_nodes), "row")
                .drop("row")
                .dropDuplicates(["node"])
            )
            return map_groups(
                candidates.join(assignments, "node"),
                "tile",
                partial(_verify_tiles, similarity),
                FINDINGS_SCHEMA,
            )

        findings = find_links(
            _find_shared_buckets(nodes, store),
            similarity.block_bytes,
            verify_candidates,
            store,
        )
        return materialize(
            assign_clusters(members, nodes, findings, store), "jaccard-classes"
        )


def _find_all_links(
    entries: DataFrame, block_bytes: int, verified: Verifier, store: Materializer
) -> DataFrame:
    """Verify every candidate pair once, so that the links can be counted."""
    block_entries = store(
        _assign_blocks(entries, _assign_locality_groups(entries, store), block_bytes)
    )
    return verified(_assign_tiles(_find_candidate_blocks(block_entries, block_entries)))


def _find_connecting_links(
    entries: DataFrame, block_bytes: int, verified: Verifier, store: Materializer
) -> DataFrame:
    """Verify enough pairs to produce the same clusters as ``_find_all_links``, but not its link counts.

    The first pass compares each bucket's lowest block with the whole bucket, which connects most
    near-duplicates. Among the bucket's remaining nodes, a pair only matters if one side is outside their
    largest component. The second pass gives those outliers their own blocks and compares them with all
    remaining nodes.
    """
    groups = _assign_locality_groups(entries, store)
    block_entries = store(_assign_blocks(entries, groups, block_bytes))
    min_blocks = block_entries.groupBy("bucket").agg(F.min("block").alias("lowest"))
    block_entries = store(
        lookup_join(block_entries, min_blocks, ["bucket"], spread_by="node")
    )
    first_pass = store(
        verified(_assign_tiles_for_selected(block_entries, F.expr("block = lowest")))
    )

    components = connected_components(first_pass.select("node", "root"), store)
    remaining = block_entries.filter("block != lowest").join(components, "node", "left")
    remaining = store(
        remaining.select(
            "node", "bucket", F.coalesce("component", "node").alias("component")
        )
    )
    sizes = remaining.groupBy("bucket", "component").count()
    bucket_stats = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n")
    )
    largest_components = store(
        bucket_stats.filter("n > 1").selectExpr("bucket", "top.component AS largest")
    )
    if largest_components.isEmpty():
        return first_pass
    unresolved = store(
        lookup_join(remaining, largest_components, ["bucket"], spread_by="node")
    )
    is_outlier = F.expr("component != largest")
    outlier_flags = unresolved.groupBy("node").agg(F.bool_or(is_outlier).alias("stray"))
    groups = store(
        groups.join(outlier_flags, "node").withColumn(
            "home", F.xxhash64("home", "stray")
        )
    )
    return first_pass.union(
        verified(
            _assign_tiles_for_selected(
                store(_assign_blocks(unresolved, groups, block_bytes)), is_outlier
            )
        )
    )


def _find_shared_buckets(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return entries of multi-node buckets: ``node``, ``bytes``, ``bucket`` and its smallest node (``home``)."""
    entries = nodes.select("node", "bytes", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("home"), F.count("*").alias("nodes")
    )
    shared_buckets = store(buckets.filter("nodes > 1").drop("nodes"))
    return store(lookup_join(entries, shared_buckets, ["bucket"], spread_by="node"))


def _assign_locality_groups(entries: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``node``, its effective ``bytes`` and its group ``home``, the smallest node within two bucket hops."""
    node_groups = entries.groupBy("node").agg(F.min("home").alias("home"))
    entries = entries.drop("home")
    bucket_groups = store(
        entries.join(node_groups, "node")
        .groupBy("bucket")
        .agg(F.min("home").alias("home"))
    )
    return store(
        lookup_join(entries, bucket_groups, ["bucket"], spread_by="node")
        .groupBy("node")
        .agg(
            F.min("home").alias("home"),
            F.greatest(F.max("bytes"), F.lit(LEAST_TEXT_BYTES)).alias("bytes"),
        )
    )


def _assign_blocks(
    entries: DataFrame, groups: DataFrame, block_bytes: int
) -> DataFrame:
    """Add each node's ``block`` to its entries.

    The partitioning does not affect which links are found. Nodes in the same locality group are
    co-located to reduce the number of tiles, and oversized groups are split by hash.
    """
    block_counts = groups.groupBy("home").agg(
        F.ceil(F.sum("bytes") / block_bytes).alias("parts")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))
    blocks = lookup_join(groups, block_counts, ["home"], spread_by="node").select(
        "node", block.alias("block")
    )
    return entries.drop("home", "bytes").join(blocks, "node")


def _find_candidate_blocks(
    block_entries: DataFrame, other_entries: DataFrame
) -> DataFrame:
    """Pair each ``node`` and its ``block`` with every ``other`` block holding a candidate from ``other_entries``."""
    bucket_blocks = other_entries.groupBy("bucket", F.col("block").alias("other")).agg(
        F.when(F.min("node") == F.max("node"), F.min("node")).alias("only")
    )
    joined = lookup_join(
        block_entries.select("node", "bucket", "block"),
        bucket_blocks,
        ["bucket"],
        spread_by="node",
    )
    return joined.filter("only IS DISTINCT FROM node").select("node", "block", "other")


def _assign_tiles(candidate_blocks: DataFrame) -> DataFrame:
    """Assign each ``node`` to every ``tile`` where it has a candidate, flagged as ``left``, ``right`` or both."""
    return candidate_blocks.distinct().selectExpr(
        "node",
        "concat(least(block, other), ' ', greatest(block, other)) AS tile",
        "block <= other AS left",
        "block >= other AS right",
    )


def _assign_tiles_for_selected(
    block_entries: DataFrame, predicate: Column
) -> DataFrame:
    """Return tile assignments for pairs in which at least one entry satisfies ``predicate``."""
    selected = block_entries.filter(predicate)
    return _assign_tiles(
        _find_candidate_blocks(selected, block_entries).union(
            _find_candidate_blocks(block_entries.filter(~predicate), selected)
        )
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text without words gets one hash of its raw bytes."""
    data, offsets = flatten_bytes(texts)
    word_hashes, _, word_offsets = hash_words(data, offsets)
    shingles, shingle_offsets = hash_shingles(word_hashes, word_offsets, width)
    sets = []
    for i, (start, end) in enumerate(pairwise(shingle_offsets)):
        if start < end:
            sorted_hashes = np.sort(shingles[start:end])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(
                np.frombuffer(
                    hashlib.sha256(data[offsets[i] : offsets[i + 1]]).digest(),
                    np.uint64,
                    1,
                )
            )
    return sets


def _compute_signatures(
    similarity: JaccardConfig,
    banding: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    # Shingle hashes are already uniform, so an odd multiplier is enough for each MinHash permutation.
    multipliers = (mix64(np.arange(math.prod(banding))).astype(np.uint32) | 1).reshape(
        banding
    )
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch, "text")):
        texts = chunk["text"].fill_null(b"")
        sets = _shingle_sets(texts, similarity.shingle_words)
        values, starts = (
            np.concatenate(sets).astype(np.uint32) | 1,
            lengths_to_offsets([len(hashes) for hashes in sets])[:-1],
        )
        bands = np.tile(mix64(np.arange(len(multipliers))), (len(sets), 1))
        for row in multipliers.T:
            bands = mix64(
                bands
                ^ np.column_stack(
                    [np.minimum.reduceat(values * factor, starts) for factor in row]
                )
            )
        is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
        fingerprints = pa.array(
            [hashlib.sha256(hashes).digest()[:16] for hashes in sets],
            pa.binary(),
            mask=is_null,
        )
        yield [
            chunk["id"],
            chunk["row"],
            fingerprints,
            np.diff(flatten_bytes(texts)[1]),
            matrix_to_list_array(bands.view(np.int64)),
        ]


def _verify_tiles(
    similarity: JaccardConfig, tiles: Iterator[pa.Table]
) -> Iterator[Columns]:
    band_count, _ = similarity.banding()
    for table in tiles:
        tile = table.combine_chunks().to_batches()[0]
        sets = [
            hashes
            for chunk in slice_batch(tile, "text")
            for hashes in _shingle_sets(chunk["text"], similarity.shingle_words)
        ]
        sizes = np.array([len(hashes) for hashes in sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
        bands = to_padded_matrix(tile["bands"], band_count)
        left, right = (
            tile[side].to_numpy(zero_copy_only=False, writable=True)
            for side in ("left", "right")
        )
        accumulator = LinkAccumulator(
            tile["node"].to_numpy(), tile["copies"].to_numpy()
        )
        shingle_mask = np.zeros(len(unique_shingles), np.uint8)
        for i in np.flatnonzero(left):
            right[i] = False
            close_in_size = (
                np.minimum(sizes, sizes[i]) / np.maximum(sizes, sizes[i])
                >= similarity.threshold
            )
            candidates = np.flatnonzero(
                right & close_in_size & (bands == bands[i]).any(axis=1)
            )
            if len(candidates):
                shingle_mask[sets[i]] = 1
                hits = shingle_mask.take(np.concatenate([sets[j] for j in candidates]))
                shingle_mask[sets[i]] = 0
                overlaps = np.add.reduceat(
                    hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                linked = candidates[
                    overlaps / (sizes[i] + sizes[candidates] - overlaps)
                    >= similarity.threshold
                ]
                accumulator.add(np.full_like(linked, i), linked)
        yield accumulator.findings()
