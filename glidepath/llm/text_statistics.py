"""Writing style statistics, transformed to be approximately normally distributed across similar texts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from glidepath.llm.batches import flatten_bytes, run_starts, segment_sums
from glidepath.llm.hashing import hash_shingles, hash_words

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "sentence_ends",
    "pauses",
    "line_breaks",
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
)

# Byte categories. Non-ASCII bytes count as lowercase letters, and unlisted bytes count as symbols.
BYTE_KINDS = {
    "small": ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "sentence_ends": b".!?",
    "pauses": b",;:'\"()-",
    "line_breaks": b"\n",
    "spaces": b" \t\r",
}
KIND_OF_BYTE = np.array(
    [
        next(
            (i for i, kind in enumerate(BYTE_KINDS.values()) if byte in kind),
            len(BYTE_KINDS),
        )
        for byte in range(256)
    ]
)

SHORT_WORD_BYTES = 3

# Smoothing terms added to the denominators so that very short texts do not produce extreme values.
PRIOR_WORDS, PRIOR_BYTES = 4, 20


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: logarithms of sizes and square roots of rates, all finite."""
    data, offsets = flatten_bytes(texts)
    hashes, word_lengths, word_offsets = hash_words(data, offsets)
    byte_counts = np.diff(offsets)
    word_counts = np.diff(word_offsets)
    num_kinds = len(BYTE_KINDS) + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_kinds, byte_counts) + KIND_OF_BYTE[data]
    )
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    counts = dict(zip([*BYTE_KINDS, "symbols"], kind_counts.T, strict=True))

    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    repeats_previous[word_offsets[:-1][word_counts > 0]] = False
    counts["doubled_words"] = segment_sums(repeats_previous, word_offsets, np.int64)
    counts["short_words"] = segment_sums(
        word_lengths <= SHORT_WORD_BYTES, word_offsets, np.int64
    )
    counts["repeated_words"], counts["commonest_word"] = _count_repetitions(
        hashes, word_offsets
    )
    counts["repeated_pairs"], _ = _count_repetitions(
        *hash_shingles(hashes, word_offsets, 2)
    )

    stats = {
        name: np.sqrt(count / (word_counts + PRIOR_WORDS))
        for name, count in counts.items()
    }
    stats |= {
        name: np.sqrt(counts[name] / (byte_counts + PRIOR_BYTES))
        for name in ("capitals", "digits", "symbols")
    }
    stats["words"] = np.log1p(word_counts)
    stats["word_length"] = np.log(
        (segment_sums(word_lengths, word_offsets) + PRIOR_BYTES)
        / (word_counts + PRIOR_WORDS)
    )
    return np.column_stack([stats[name] for name in STATISTICS])


def _count_repetitions(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total duplicate count and its maximum for any one hash, excluding first occurrences."""
    num_texts = len(offsets) - 1
    id_bits = num_texts.bit_length()
    keys = np.sort(
        np.repeat(np.arange(num_texts, dtype=np.uint64), np.diff(offsets))
        << 64 - id_bits
        | hashes >> id_bits
    )
    starts = run_starts(keys)
    text_ids = (keys[starts] >> 64 - id_bits).astype(np.intp)
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_ids, repeats)
    return np.bincount(text_ids, repeats, num_texts), max_repeats
