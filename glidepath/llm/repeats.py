"""Exact substring deduplication across a corpus, using run-length indexes.

The corpus is too large for one index, so windows are partitioned into *shards* by anchor, which
co-locates all occurrences of a substring. A window with a unique anchor cannot be a duplicate and
is skipped. An anchor's shard is the neighbourhood of its first occurrence, so copies of a passage go
to the same shard as the first copy without being split. This makes each shard highly repetitive and
keeps its run-length index small. A task indexes each shard and finds long matches from its matching
statistics.

An anchor that is too frequent for one shard is a *hot* key (flagged as ``crowded``) and is salted
across several. Each shard marks its local duplicates and forwards one occurrence of every distinct
window. The search is repeated on the forwarded windows, with longer anchors, until no anchor is hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.anchors import iter_anchored_segments
from glidepath.llm.batches import (
    Columns,
    apply_arrow_udf,
    flatten_bytes,
    map_batches,
    map_groups,
    concat_ranges,
    run_starts,
    slice_batch,
    text_bytes,
)
from glidepath.llm.hashing import mix64
from glidepath.llm.rows import ROW_KEY_TYPE, row_key
from glidepath.llm.run_length_index import RunLengthIndex
from glidepath.operators.columns import union_by_name
from glidepath.operators.joins import lookup_join
from glidepath.sources.scratch import Materializer, materialize, workspace

# A neighbourhood spans 2 ** NEIGHBOURHOOD_BITS bytes of one text, which also limits the passage length.
NEIGHBOURHOOD_BITS = 11

# Small shards are coalesced into one index until it reaches this size.
INDEX_BYTES = 1 << 19

ANCHOR_CHUNK_BYTES = 1 << 22

# A passage is a slice (``bytes``) of the row identified by ``key``, starting at byte offset ``origin``.
PASSAGE_SCHEMA = f"key {ROW_KEY_TYPE}, origin int"


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum length of a duplicate. Anchors that occur more than
    ``shard_occurrences`` times are salted, which does not affect the result.
    """

    min_bytes: int = 200
    shard_occurrences: int = 256

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.shard_occurrences < 4:
            raise ValueError(
                "a repeat has at least one byte, and a shard takes at least four occurrences"
            )

    def anchor_lengths(self) -> Iterator[int]:
        """Return the anchor length for each search pass.

        Once the anchor spans the whole window, each pass leaves at most half of a hot anchor's copies.
        """
        return chain(
            [-(-self.min_bytes // 3), -(-self.min_bytes * 4 // 5)],
            repeat(self.min_bytes),
        )


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove all duplicate substrings of at least ``min_bytes``, returning one row per input row.

    Every occurrence is removed, including the first, even if occurrences overlap or are in the same
    document. The output columns are ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``end`` of each
    maximal removed range) and ``kept`` (the remaining UTF-8 bytes, which may start or end mid-character).

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts of any
    length are searched in full. Duplicate rows count as repeats of each other, and null ids get no
    special treatment. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", row_key().alias("key"), text_bytes().alias("bytes"))
    with workspace(spark, "repeats") as store:
        spans = _find_repeated_spans(
            texts.select("key", F.lit(0).alias("origin"), "bytes"), config, store
        )
        doc_spans = materialize(
            spans.groupBy("key").agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            ),
            "repeats",
        )
    schema = "n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    cleaned = apply_arrow_udf(
        spark, _remove_spans, schema, F.col("bytes"), F.col("spans")
    )
    return (
        texts.join(doc_spans, "key", "left")
        .select("doc_id", cleaned.alias("cleaned"))
        .select("doc_id", "cleaned.*")
    )


def _find_repeated_spans(
    passages: DataFrame, config: RepeatConfig, store: Materializer
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover all duplicate substrings in the passages."""
    spans = []
    search = partial(_search_shards, config.min_bytes)
    for anchor_bytes in config.anchor_lengths():
        sharded = _shard_passages(passages, config, anchor_bytes, store)
        results = store(
            map_groups(
                sharded, "shard", search, f"{PASSAGE_SCHEMA}, end int, bytes binary"
            )
        )
        spans.append(
            results.filter("bytes IS NULL").selectExpr("key", "origin AS start", "end")
        )
        passages = results.filter("bytes IS NOT NULL").drop("end")
        if passages.isEmpty():
            break
    return union_by_name(*spans)


def _shard_passages(
    passages: DataFrame, config: RepeatConfig, anchor_bytes: int, store: Materializer
) -> DataFrame:
    """Return the passage slices with repeated anchors, each with its ``shard`` and hot-key flag (``crowded``)."""
    schema = f"{PASSAGE_SCHEMA}, start int, end int, anchor bigint, recurs boolean"
    segments = store(
        map_batches(
            passages, partial(_extract_segments, config.min_bytes, anchor_bytes), schema
        )
    )
    neighbourhood = F.shiftright(F.col("origin") + F.col("start"), NEIGHBOURHOOD_BITS)
    anchors = segments.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR any(recurs)").alias("repeated"),
        F.xxhash64(
            F.min(F.shiftleft("key.content", 31 - NEIGHBOURHOOD_BITS) + neighbourhood)
        ).alias("shard"),
        # Round up to a power of two so that anchors in a heavily duplicated passage mostly share a salt count.
        F.expr(
            f"bigint(pow(2, ceil(log2(ceil(count(*) / {config.shard_occurrences})))))"
        ).alias("salts"),
    )
    candidates = (
        lookup_join(
            segments,
            store(anchors.filter("repeated").drop("repeated")),
            ["anchor"],
            spread_by="key",
        )
        .groupBy("key", "origin")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "shard", "salts"))
            ).alias("wanted")
        )
    )
    schema = f"{PASSAGE_SCHEMA}, shard bigint, crowded boolean, bytes binary"
    return map_batches(
        passages.join(store(candidates), ["key", "origin"]),
        partial(_slice_passages, config.min_bytes),
        schema,
    )


def _extract_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_batch(batch, "bytes", ANCHOR_CHUNK_BYTES)
    ):
        if segments := list(
            iter_anchored_segments(*flatten_bytes(chunk["bytes"]), window, anchor_bytes)
        ):
            rows, *segment_columns = map(np.concatenate, zip(*segments, strict=True))
            yield [
                chunk["key"].take(rows),
                chunk["origin"].take(rows),
                *segment_columns,
            ]


def _slice_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Slice candidate segments out of their passages, merging adjacent segments assigned to the same shard.

    Slices of a passage never share a window, so a window cannot match itself. Salts are derived from
    the passage and its running occurrence count. This distributes even a single heavily duplicated
    row, and keeps shard assignment deterministic across task retries regardless of input order.
    """
    passage_counts: Counter[tuple[int, int, int]] = Counter()
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch, "bytes")):
        rows = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
        starts, ends, shards, n_salts = (
            field.to_numpy() for field in chunk["wanted"].flatten().flatten()
        )
        is_break = np.diff([rows, shards, n_salts, starts >> NEIGHBOURHOOD_BITS]).any(
            axis=0
        )
        is_break |= starts[1:] != ends[:-1] - window + 1
        is_first = np.append(True, is_break)
        rows, starts, ends, n_salts = (
            rows[is_first],
            starts[is_first],
            ends[np.append(is_break, True)],
            n_salts[is_first],
        )
        contents, origins, seeds = (
            chunk["bytes"].to_pylist(),
            chunk["origin"].to_numpy(),
            [],
        )
        for passage in zip(
            chunk["key"].field("content").to_pylist(),
            origins.tolist(),
            map(len, contents),
            strict=True,
        ):
            passage_counts[passage] += 1
            seeds.append(hash((*passage, passage_counts[passage])))
        yield [
            chunk["key"].take(rows),
            origins[rows] + starts,
            shards[is_first]
            ^ mix64(np.take(seeds, rows) ^ starts).view(np.int64) % n_salts,
            n_salts > 1,
            [
                contents[row][start:end]
                for row, start, end in zip(rows, starts, ends, strict=True)
            ],
        ]


def _search_shards(window: int, shards: Iterator[pa.Table]) -> Iterator[Columns]:
    """Yield duplicate spans (with null bytes) and passages that forward one copy of each distinct hot window."""
    for passages in _coalesce_shards(shards):
        data, offsets = flatten_bytes(passages["bytes"])
        has_earlier, has_later = (
            RunLengthIndex.build(data, offsets).matching_statistics() >= window
        )
        lengths = np.diff(offsets)
        is_hot = passages["crowded"].to_numpy(zero_copy_only=False)
        hot_windows = concat_ranges(
            offsets[:-1], (lengths - window + 1).clip(min=0) * is_hot
        )
        for windows, forward in (
            (np.flatnonzero(has_earlier | has_later), False),
            (hot_windows[~has_earlier[hot_windows]], True),
        ):
            rows = np.searchsorted(offsets, windows, side="right") - 1
            # Gaps and islands: this value is constant over consecutive offsets in a passage and increases otherwise.
            run_indices = run_starts(windows - np.arange(len(windows)) + rows)
            rows, starts = rows[run_indices], windows[run_indices]
            ends = starts + np.diff(run_indices, append=len(windows)) + window - 1
            offset_shift = passages["origin"].to_numpy()[rows] - offsets[rows]
            contents = [
                data[start:end].tobytes() if forward else None
                for start, end in zip(starts, ends, strict=True)
            ]
            yield [
                passages["key"].take(rows),
                starts + offset_shift,
                ends + offset_shift,
                contents,
            ]


def _coalesce_shards(shards: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for shard in shards:
        buffer += shard.to_batches()
        buffered_bytes += shard["bytes"].nbytes
        if buffered_bytes >= INDEX_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_spans(texts: pa.Array, found: pa.Array) -> Columns:
    sizes, merged_spans, cleaned = [], [], []
    for text, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
        runs: list[tuple[int, int]] = []
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            if runs and start <= runs[-1][1]:
                runs[-1] = runs[-1][0], max(runs[-1][1], end)
            else:
                runs.append((start, end))
        sizes.append(len(text))
        merged_spans.append(runs)
        cleaned.append(
            b"".join(
                text[start:end]
                for (_, start), (end, _) in pairwise([(0, 0), *runs, (len(text), 0)])
            )
        )
    return [sizes, merged_spans, cleaned]
