"""Vectorized 64-bit hashing of words and shingles over batches of text."""

from __future__ import annotations

import re

import numpy as np

from glidepath.llm.batches import lengths_to_offsets, concat_ranges, segment_sums
from glidepath.llm.words import WORD_PATTERN

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup table that lowercases word bytes and maps separator bytes to 0.
WORD_BYTES = np.array(
    [
        bytes([n]).lower()[0] if re.match(WORD_PATTERN, chr(n)) else 0
        for n in range(256)
    ],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, word lengths in bytes and per-text word offsets for a batch of texts."""
    delimited = np.insert(WORD_BYTES[data], offsets, 0)
    in_word = delimited > 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    indexed_bytes = concat_ranges(0, lengths) << 8 | delimited[in_word]
    hashes = mix64(segment_sums(mix64(indexed_bytes), lengths_to_offsets(lengths)))
    return hashes, lengths, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-text offsets. A shorter text with any words is one shingle."""
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_GAMMA + word_hashes.take(
            starts + step, mode="clip"
        ) * (starts + step < ends)
    return mix64(hashes), lengths_to_offsets(shingle_counts)
