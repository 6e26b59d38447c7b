"""A byte-level BPE vocabulary with vectorized merging over batches of short spans.

Encodings are stored as *marks*: for each byte, the id of the token that starts there, or ``INSIDE_TOKEN``.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from glidepath.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    concat_ranges,
    run_starts,
)

INSIDE_TOKEN = -1
NO_MERGE = np.iinfo(np.int32).max

# Pre-tokenization regex used by the public 50k byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """BPE tokens indexed by rank, which is also the token id. Matches of ``pattern`` must fully cover any text.

    As in any trained BPE vocabulary, every byte must be a token, and every longer token must be
    reachable by merging lower-ranked tokens. Otherwise ``ValueError`` is raised.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[left] * len(self.tokens) + ranks[right]: rank
            for token, rank in ranks.items()
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token)))
            if all(
                len(part) == 1 or ranks.get(part, rank) < rank for part in (left, right)
            )
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE], np.int32)
        data, offsets = flatten_bytes(pa.array(list(ranks), pa.binary()))
        if self._merge(data, offsets)[offsets[:-1]].tolist() != list(ranks.values()):
            raise ValueError(
                "the merges do not build every token from tokens of lower rank"
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def marks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each span between consecutive offsets independently. Duplicate spans are encoded only once."""
        spans = binary_array(data, offsets).dictionary_encode()
        data, offsets = flatten_bytes(spans.dictionary)
        encoded = list_array(self._merge(data, offsets), offsets).take(spans.indices)
        return encoded.flatten().to_numpy(zero_copy_only=False, writable=True)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Repeatedly merge the lowest-ranked pair in each span, left to right, until no merges remain."""
        marks = np.full(len(data), INSIDE_TOKEN, np.int32)
        token_ids, positions = self._byte_ids[data], np.arange(
            len(data), dtype=np.int32
        )
        span_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        merge_ranks, is_new = np.full(len(data), NO_MERGE, np.int32), np.ones(
            len(data), bool
        )
        while len(token_ids):
            stale = np.flatnonzero(
                (is_new[:-1] | is_new[1:]) & (span_ids[:-1] == span_ids[1:])
            )
            pair_keys = (
                token_ids[stale].astype(np.int64) * len(self.tokens)
                + token_ids[stale + 1]
            )
            merge_ranks[stale] = self._merged[self._pairs.get_indexer(pair_keys)]

            starts = run_starts(span_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(merge_ranks, starts),
                np.diff(starts, append=len(token_ids)),
            )
            is_active = min_ranks != NO_MERGE
            finished = np.flatnonzero(~is_active)
            marks[positions[finished]] = token_ids[finished]

            selected = np.flatnonzero(is_active & (merge_ranks == min_ranks))
            # When pairs overlap, as in "aaaa", merge every other pair.
            overlap_starts = run_starts(selected - np.arange(len(selected)))
            selected = selected[
                concat_ranges(0, np.diff(overlap_starts, append=len(selected))) % 2 == 0
            ]
            is_new = np.zeros(len(token_ids), bool)
            token_ids[selected], is_new[selected], is_active[selected + 1] = (
                merge_ranks[selected],
                True,
                False,
            )
            merge_ranks[selected] = NO_MERGE
            remaining = np.flatnonzero(is_active)
            token_ids, positions, span_ids, merge_ranks, is_new = (
                values.take(remaining)
                for values in (token_ids, positions, span_ids, merge_ranks, is_new)
            )
        return marks
