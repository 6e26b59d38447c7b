"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

The more repetitive a collection is, the fewer runs it has (Gagie, Navarro and Prezza, 2020).
Within a run, the LF mapping keeps adjacent suffixes adjacent, so their longest common prefix (LCP)
grows by one. A suffix only gets a new neighbour at a run boundary, where the samples identify it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from glidepath.llm.batches import lengths_to_offsets, run_starts

# Approximate number of symbols compared per iteration when computing LCP lengths.
COMPARE_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True, eq=False)
class RunLengthIndex:
    """A run-length BWT index of passages. Every array except ``offsets`` has one entry per run.

    A run covers suffix array rows ``first_row`` to ``last_row``. Adding ``shift`` to a row gives the row
    of the suffix starting one byte earlier (the LF mapping). After that step, ``shared_above`` is the LCP
    length of the run's first suffix and its new neighbour, and ``shared_below`` is the same for its last suffix.
    """

    offsets: np.ndarray
    first_row: np.ndarray
    last_row: np.ndarray
    shift: np.ndarray
    shared_above: np.ndarray
    shared_below: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        # End each passage with a unique sentinel that sorts before all bytes, so matches cannot span passages.
        num_passages = len(offsets) - 1
        symbols = np.insert(
            data.astype(np.int32) + num_passages, offsets[1:], np.arange(num_passages)
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        first_row = run_starts(bwt)
        last_row = np.append(first_row[1:], len(symbols)) - 1
        heads = bwt[first_row]
        first_sample = suffixes[first_row]
        last_sample = suffixes[last_row]

        run_order = np.argsort(heads, kind="stable")
        shift, lcp_above, lcp_below = np.zeros((3, len(heads)), np.int64)
        shift[run_order] = (
            lengths_to_offsets((last_row - first_row + 1)[run_order])[:-1]
            - first_row[run_order]
        )
        same_head = heads[run_order[:-1]] == heads[run_order[1:]]
        prev_runs = run_order[:-1][same_head]
        next_runs = run_order[1:][same_head]
        lcp_above[next_runs] = lcp_below[prev_runs] = 1 + _common_prefix_lengths(
            symbols, last_sample[prev_runs], first_sample[next_runs]
        )
        return cls(offsets, first_row, last_row, shift, lcp_above, lcp_below)

    def matching_statistics(self) -> np.ndarray:
        """Return the LCP length of the suffix at each byte with its lexicographic predecessor and successor.

        The maximum of the two rows is the length of the longest repeated substring starting at that byte.
        All passages are traversed in lockstep, from their last byte to their first.
        """
        lengths = np.diff(self.offsets)
        rows = np.argsort(-lengths, kind="stable")
        ends = self.offsets[1:][rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        statistics = np.zeros((2, self.offsets[-1]), np.int32)
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths.max()))
        for step, num_active in enumerate(active_counts, start=1):
            rows = rows[:num_active]
            runs = self.last_row.searchsorted(rows)
            lcp_above = np.where(
                rows == self.first_row[runs],
                self.shared_above[runs],
                lcp_above[:num_active] + 1,
            )
            lcp_below = np.where(
                rows == self.last_row[runs],
                self.shared_below[runs],
                lcp_below[:num_active] + 1,
            )
            rows = rows + self.shift[runs]
            positions = ends[:num_active] - step
            statistics[0][positions], statistics[1][positions] = lcp_above, lcp_below
        return statistics


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by ranking progressively longer prefixes. The last symbol must be unique."""
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int32)
    prefix_length = 1
    keys = ranks.astype(np.int64)
    while True:
        bits = max(int(keys.max()).bit_length(), 1)
        for part in range(1, 63 // bits):
            keys <<= bits
            keys |= ranks.take(order + part * prefix_length, mode="clip")
        prefix_length *= 63 // bits
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        keys = keys[permutation]
        keys = lengths_to_offsets(keys[1:] != keys[:-1])
        if keys[-1] == len(symbols) - 1:
            return order
        ranks[order] = keys


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        width = min(COMPARE_CHUNK_SIZE // len(active) + 1, len(symbols))
        chunk_offsets = lengths[active, None] + np.arange(width)
        lhs, rhs = (
            symbols.take(starts[active, None] + chunk_offsets, mode="clip")
            for starts in (left, right)
        )
        matched = (
            np.logical_and.accumulate(lhs == rhs, axis=1).sum(axis=1)
            if width > 1
            else (lhs == rhs)[:, 0]
        )
        lengths[active] += matched
        active = active[matched == width]
    return lengths
