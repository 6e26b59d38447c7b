"""Content-defined segmentation of texts, used to group identical windows together.

A window's *anchor* (its minimizer) is the smallest hash among its fixed-length substrings. Identical
windows have the same anchor regardless of position, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from glidepath.llm.batches import concat_ranges, run_starts
from glidepath.llm.hashing import GOLDEN_GAMMA

WINDOWS_PER_CHUNK = 1 << 15

# Only periodic text keeps the same anchor for longer than a window. Split such runs after this many windows.
MAX_SEGMENT_WINDOWS = 512


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split each text into segments of consecutive windows that share an anchor.

    Every window belongs to exactly one segment. Yields parallel arrays of the text index, the segment's
    start and end offsets within that text, its anchor, and whether the anchor may repeat within the
    segment. If it cannot, the segment's windows are all distinct.
    """
    hashes_per_window = window_bytes - anchor_bytes + 1
    boundaries = np.sort(np.concatenate([offsets, offsets - window_bytes + 1]))
    for base in range(0, len(data) - window_bytes + 1, WINDOWS_PER_CHUNK):
        chunk = data[base : base + WINDOWS_PER_CHUNK + window_bytes - 1]
        hashes = _sliding_reduce(_combine_hashes, chunk.astype(np.uint64), anchor_bytes)
        anchors = _sliding_reduce(np.minimum, hashes, hashes_per_window)
        minimizers = hashes[
            _sliding_reduce(
                np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
            )
            == hashes
        ]
        repeated_anchors = minimizers[1:][minimizers[1:] == minimizers[:-1]]

        local_boundaries = (
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        )
        local_starts = np.union1d(run_starts(anchors), local_boundaries)
        segment_counts = -(
            -np.diff(local_starts, append=len(anchors)) // MAX_SEGMENT_WINDOWS
        )
        local_starts = (
            np.repeat(local_starts, segment_counts)
            + concat_ranges(0, segment_counts) * MAX_SEGMENT_WINDOWS
        )
        starts = base + local_starts
        ends = base + np.append(local_starts[1:], len(anchors)) + window_bytes - 1
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        segment_anchors = anchors[local_starts[in_bounds]]
        text_starts = offsets[text_indices]
        yield text_indices, starts[in_bounds] - text_starts, ends[
            in_bounds
        ] - text_starts, segment_anchors.view(np.int64), np.isin(
            segment_anchors, repeated_anchors
        )


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN_GAMMA
    hashes ^= hashes >> 29
    hashes += right
    hashes *= GOLDEN_GAMMA
    return hashes
