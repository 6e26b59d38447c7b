"""Byte-level BPE implemented as a tree reduction.

Each text is recursively halved, ignoring word and character boundaries, and the leaves are encoded
independently. Adjacent encodings are combined by re-encoding a window of tokens around their boundary.
A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
(Berglund and van der Merwe, 2023). So once re-encoding leaves the window's outermost tokens unchanged,
nothing outside it can change; until then, the window size is doubled. Combining is associative, so
any tree produces the same tokens as the sequential algorithm.

The merge loop never runs over a long unsplit pre-token, and all boundaries at the same tree level
are processed together across the whole batch.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import (
    Columns,
    apply_arrow_udf,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from glidepath.llm.rows import with_struct_fields
from glidepath.llm.vocabulary import INSIDE_TOKEN, Vocabulary
from glidepath.sources.scratch import ship_library

LEAF_BYTES = 256
INITIAL_MERGE_RADIUS = 8
LEAF_TOKENS = 64

# Larger chunks have a higher share of duplicate pre-tokens.
ENCODE_CHUNK_BYTES = 1 << 21


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``. With ``round_trip``, also add their ``decoded`` bytes.

    There are no special tokens, and merges of equal rank are applied leftmost first. Null or empty
    texts produce no tokens, and invalid UTF-8 is treated as the replacement character.
    Texts are never truncated and rows are encoded independently, so null ids, duplicate rows and
    empty DataFrames pass through. Other columns are preserved unless an output column has the same name.
    """
    if leaf_bytes < 1:
        raise ValueError("a leaf holds at least one byte")

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encode(vocabulary, texts, leaf_bytes)
        return [ids, decode(vocabulary, ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return with_struct_fields(
        docs_df,
        apply_arrow_udf(
            docs_df.sparkSession,
            encode_batch,
            schema,
            text,
            slice_bytes=ENCODE_CHUNK_BYTES,
        ),
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The result is empty for an empty list, and null if the list is null or contains a null or unknown id.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode(vocabulary, ids)

    return df.withColumn("decoded", decode_batch("token_ids"))


def encode(
    vocabulary: Vocabulary, texts: pa.Array, leaf_bytes: int = LEAF_BYTES
) -> pa.Array:
    """Encode each text in a batch as a list of token ids."""
    data, offsets = flatten_bytes(texts)
    pretoken_offsets = _piece_offsets(texts, vocabulary.pattern)
    if pretoken_offsets[-1] != len(data):
        raise ValueError("the split pattern leaves out a part of a text")
    levels = _build_split_levels(offsets, leaf_bytes)
    is_boundary = np.zeros(len(data) + 1, bool)
    for positions in (pretoken_offsets, *(midpoints for _, midpoints, _ in levels)):
        is_boundary[positions] = True
    # Append a sentinel that marks a token start after the last text.
    marks = np.append(vocabulary.marks(data, np.flatnonzero(is_boundary)), np.int32(0))
    for starts, splits, ends in reversed(levels):
        # Tokens never span pre-tokens, so only splits inside a pre-token need merging, and only within its bounds.
        pretoken_idx = np.searchsorted(pretoken_offsets, splits, side="right") - 1
        bounds = np.array(
            [
                np.maximum(starts, pretoken_offsets[pretoken_idx]),
                splits,
                np.minimum(ends, pretoken_offsets[pretoken_idx + 1]),
            ]
        )
        _merge_at_boundaries(
            vocabulary, data, marks, bounds[:, pretoken_offsets[pretoken_idx] < splits]
        )
    token_starts = np.flatnonzero(marks[:-1] != INSIDE_TOKEN)
    return list_array(marks[token_starts], np.searchsorted(token_starts, offsets))


def decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of token ids in a batch to bytes by decoding its leaves and concatenating them pairwise."""
    flat_ids = ids.flatten().fill_null(INSIDE_TOKEN).to_numpy()
    parts = vocabulary.tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens)))
    )
    counts = ids.value_lengths().fill_null(0).to_numpy()
    fan_in = LEAF_TOKENS
    while (counts != 1).any():
        parent_counts = np.maximum(-(-counts // fan_in), 1)
        starts = (
            np.repeat(lengths_to_offsets(counts)[:-1], parent_counts)
            + concat_ranges(0, parent_counts) * fan_in
        )
        parts = pc.binary_join(list_array(parts, np.append(starts, len(parts))), b"")
        counts, fan_in = parent_counts, 2
    return pc.if_else(ids.is_valid(), parts, None)


def _piece_offsets(texts: pa.Array, pattern: str) -> np.ndarray:
    pretokenize = partial(regex.compile(pattern).findall, concurrent=False)
    sizes = [
        pc.binary_length(pa.array(pretokenize(text), pa.string())).to_numpy()
        for text in texts.to_pylist()
    ]
    return lengths_to_offsets(np.concatenate(sizes or [[]]))


def _build_split_levels(
    offsets: np.ndarray, leaf_bytes: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the starts, midpoints and ends of the internal nodes of every text's tree, by level from the root."""
    levels = []
    starts = offsets[:-1]
    ends = offsets[1:]
    while (needs_split := ends - starts > leaf_bytes).any():
        starts = starts[needs_split]
        ends = ends[needs_split]
        midpoints = (starts + ends) // 2
        levels.append((starts, midpoints, ends))
        starts = np.append(starts, midpoints)
        ends = np.append(midpoints, ends)
    return levels


def _merge_at_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, marks: np.ndarray, bounds: np.ndarray
) -> None:
    """Merge the encodings on both sides of each split in place. The rows of ``bounds`` are starts, splits and ends."""
    radius = INITIAL_MERGE_RADIUS
    while bounds.size:
        starts, splits, ends = bounds
        left = _find_token_start(marks, np.maximum(splits - radius, starts), -1)
        right = _find_token_start(marks, np.minimum(splits + radius, ends), 1)
        last_token_start = _find_token_start(marks, right - 1, -1)
        window_indices = concat_ranges(left, right - left)
        offsets = lengths_to_offsets(right - left)
        new_marks = vocabulary.marks(data[window_indices], offsets)
        converged = (left == starts) | (new_marks[offsets[:-1]] == marks[left])
        converged &= (right == ends) | (
            new_marks[offsets[:-1] + last_token_start - left] == marks[last_token_start]
        )
        update_mask = np.repeat(converged, right - left)
        marks[window_indices[update_mask]] = new_marks[update_mask]
        bounds, radius = bounds[:, ~converged], 2 * radius


def _find_token_start(
    marks: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Return the nearest token start from each position (inclusive), scanning in the direction of ``step``."""
    while (inside_token := marks[positions] == INSIDE_TOKEN).any():
        positions = positions + step * inside_token
    return positions
