"""Fitted regressors stored as NumPy arrays for scoring Arrow batches.

MLlib scores row by row, with one model per query plan. Using arrays lets every airport's model
run in a single pass and makes forest scoring several times faster.

Input rows hold the spec's features, with each one-hot block stored as a category index (*slot*). Each
element of the expanded feature vector is a *term*: a numeric feature's value, or an indicator for one slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from glidepath.sources.scratch import ship_library

# Sentinel slot for numeric terms.
NO_SLOT = -1

# Traverse trees in blocks of rows small enough to fit in the CPU cache.
ROWS_PER_BLOCK = 64

# Bitmask cost grows with leaf count but traversal cost only with depth, so use traversal above these limits.
MAX_MASKED_LEAVES_PER_TREE = 512
MAX_MASK_BITS = 64 << 20
WORD_BITS = 64
WORDS_PER_BLOCK = 50_000

# Memory limit for a single model in each Python worker.
MAX_MODEL_BYTES = 256 << 20


@dataclass(frozen=True, eq=False)
class LinearCorrection:
    """A linear model with one coefficient per (feature, slot) term, plus its final training ``objective``."""

    terms: np.ndarray
    coefficients: np.ndarray
    intercept: float
    objective: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return (build_design_matrix(self.terms, features) * self.coefficients).sum(
            axis=1
        ) + self.intercept


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble that predicts by summing the ``value`` of each leaf a row reaches.

    Nodes share a small set of split conditions, each testing whether one of the ``terms`` exceeds its
    threshold. A node's ``children`` are its false and true branches; a leaf points to itself.
    """

    terms: np.ndarray
    thresholds: np.ndarray
    roots: np.ndarray
    test: np.ndarray
    children: np.ndarray
    value: np.ndarray
    fitting_rows: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        decisions = build_design_matrix(self.terms, features) > self.thresholds
        # Consecutive rows of a flight usually have identical split decisions, so deduplicate before traversal.
        packed = np.ascontiguousarray(np.packbits(decisions, axis=1))
        _, unique_indices, inverse = np.unique(
            packed.view(f"V{packed.shape[1]}")[:, 0],
            return_index=True,
            return_inverse=True,
        )
        blocks = np.split(
            decisions[unique_indices],
            range(ROWS_PER_BLOCK, len(unique_indices), ROWS_PER_BLOCK),
        )
        return np.concatenate([self._walk(block) for block in blocks])[inverse]

    def cut(
        self, trees: int, max_depth: int, min_split_rows: int = 2, scale: float = 1.0
    ) -> TreeEnsemble:
        """Return the first ``trees`` trees, pruned to satisfy ``max_depth`` and ``min_split_rows``."""
        is_split = (self.children[:, 0] != np.arange(len(self.value))) & (
            self.fitting_rows >= min_split_rows
        )
        levels = [self.roots[:trees]]
        while len(levels) <= max_depth and len(
            parents := levels[-1][is_split[levels[-1]]]
        ):
            levels.append(self.children[parents].ravel())
        is_split[levels[-1]] = False
        retained = np.sort(np.concatenate(levels))
        return replace(
            self,
            roots=retained.searchsorted(levels[0]),
            test=self.test[retained],
            children=retained.searchsorted(
                np.where(
                    is_split[retained, None], self.children[retained], retained[:, None]
                )
            ),
            value=self.value[retained] * scale,
            fitting_rows=self.fitting_rows[retained],
            depth=len(levels) - 1,
        )

    def _walk(self, decisions: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(decisions))[:, None] * decisions.shape[1]
        nodes = np.tile(self.roots, (len(decisions), 1))
        flat_decisions = decisions.ravel()
        for _ in range(self.depth):
            nodes = self.children.take(
                2 * nodes + flat_decisions.take(row_offsets + self.test.take(nodes))
            )
        return self.value.take(nodes).sum(axis=1)


Correction = LinearCorrection | TreeEnsemble


@dataclass(frozen=True, eq=False)
class LeafMasks:
    """A bitmask representation of a ``TreeEnsemble`` for batch scoring, with identical predictions.

    Each feature is binned by its ``edges`` so that split decisions are constant within a bin. A bin's mask
    has a bit set for each reachable leaf, so ANDing the masks of a row's bins leaves one bit per tree.
    Each tree is aligned to a 64-bit word boundary. Nulls are imputed with the feature's ``missing`` value.
    """

    edges: np.ndarray
    first_bins: np.ndarray
    missing: np.ndarray
    masks: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        bins = np.empty((len(self.missing), len(features)), np.intp)
        for i, (first_bin, end_bin) in enumerate(pairwise(self.first_bins)):
            values = np.where(np.isnan(features[:, i]), self.missing[i], features[:, i])
            bins[i] = first_bin + self.edges[first_bin:end_bin].searchsorted(values)
        # Consecutive rows of a flight usually fall into the same bins, so score each run only once.
        changes = _bin_change_mask(bins)
        is_run_start = changes.any(axis=0)
        bins_by_stability = bins[changes.sum(axis=1).argsort()].compress(
            is_run_start, axis=1
        )
        block_size = max(WORDS_PER_BLOCK // self.masks.shape[1], 1)
        blocks = [
            self._look_up(bins_by_stability[:, start : start + block_size])
            for start in range(0, is_run_start.sum(), block_size)
        ]
        return np.concatenate([[], *blocks])[is_run_start.cumsum() - 1]

    def _look_up(self, bins: np.ndarray) -> np.ndarray:
        """Score binned rows, ANDing masks once per run of rows that match on all features processed so far."""
        run_starts = np.logical_or.accumulate(_bin_change_mask(bins))
        run_ids = run_starts.cumsum(axis=1) - 1
        # The leading features have so few runs that reducing them together is cheaper than one at a time.
        num_stable = max(
            np.count_nonzero(run_ids[:, -1] * len(bins) < bins.shape[1]), 1
        )
        reachable = np.bitwise_and.reduce(
            self.masks.take(bins[:num_stable, run_starts[num_stable - 1]], axis=0)
        )
        for feature_bins, starts, prev_run_ids in zip(
            bins[num_stable:],
            run_starts[num_stable:],
            run_ids[num_stable - 1 :],
            strict=False,
        ):
            masks = self.masks.take(feature_bins[starts], axis=0)
            masks &= (
                reachable
                if len(reachable) == len(masks)
                else reachable.take(prev_run_ids[starts], axis=0)
            )
            reachable = masks
        word_indices = np.flatnonzero(reachable != 0).reshape(len(reachable), -1)
        bit_indices = np.bitwise_count(reachable.take(word_indices) - 1)
        word_indices -= np.arange(0, reachable.size, reachable.shape[1])[:, None]
        return self.value.take(word_indices * WORD_BITS + bit_indices).sum(axis=1)


def optimize_for_scoring(correction: Correction) -> Correction | LeafMasks:
    """Return the fastest representation of a correction model for batch scoring."""
    if not isinstance(correction, TreeEnsemble):
        return correction
    edges, fill_values = [], []
    for feature in range(correction.terms[:, 0].max() + 1):
        uses_feature = correction.terms[:, 0] == feature
        max_slot = correction.terms[uses_feature, 1].max(initial=NO_SLOT)
        is_numeric = max_slot == NO_SLOT
        edges.append(
            np.union1d(
                (
                    correction.thresholds[uses_feature]
                    if is_numeric
                    else range(NO_SLOT, max_slot + 1)
                ),
                np.inf,
            )
        )
        fill_values.append(0 if is_numeric else NO_SLOT)
    bin_offsets = np.cumsum([0, *map(len, edges)])
    num_trees = len(correction.roots)
    num_leaves = (len(correction.value) + num_trees) // 2
    if (
        num_leaves > num_trees * MAX_MASKED_LEAVES_PER_TREE
        or (num_leaves + num_trees * WORD_BITS) * bin_offsets[-1] > MAX_MASK_BITS
    ):
        return correction
    return LeafMasks(
        np.concatenate(edges),
        bin_offsets,
        np.array(fill_values),
        *_build_masks_and_values(correction, edges),
    )


def _build_masks_and_values(
    trees: TreeEnsemble, edges: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the per-bin leaf masks and leaf values, evaluating splits on each bin's feature at its upper edge."""
    decisions = (
        build_design_matrix(
            trees.terms, np.tile(np.concatenate(edges)[:, None], len(edges))
        )
        > trees.thresholds
    ).T
    is_other_feature = trees.terms[:, :1] != np.repeat(
        np.arange(len(edges)), list(map(len, edges))
    )
    branch_masks = np.stack(
        [is_other_feature | ~decisions, is_other_feature | decisions], axis=1
    )
    nodes = trees.roots
    tree_ids = np.arange(len(trees.roots))
    reachable = np.ones((len(nodes), branch_masks.shape[2]), bool)
    leaves_by_level = []
    while len(nodes):
        is_split = trees.children[nodes, 0] != nodes
        leaves_by_level.append(
            (nodes[~is_split], tree_ids[~is_split], reachable[~is_split])
        )
        reachable = (
            reachable[is_split, None] & branch_masks[trees.test[nodes[is_split]]]
        ).reshape(-1, branch_masks.shape[2])
        nodes = trees.children[nodes[is_split]].ravel()
        tree_ids = tree_ids[is_split].repeat(2)
    leaves, tree_ids, reachable = map(
        np.concatenate, zip(*leaves_by_level, strict=True)
    )
    order = tree_ids.argsort()
    padding = -np.bincount(tree_ids) % WORD_BITS
    bit_indices = np.arange(len(leaves)) + (padding.cumsum() - padding)[tree_ids[order]]
    leaf_values = np.zeros(len(leaves) + padding.sum())
    leaf_masks = np.zeros((len(leaf_values), branch_masks.shape[2]), bool)
    leaf_values[bit_indices], leaf_masks[bit_indices] = (
        trees.value[leaves[order]],
        reachable[order],
    )
    return (
        np.packbits(np.ascontiguousarray(leaf_masks.T), axis=1, bitorder="little").view(
            "<u8"
        ),
        leaf_values,
    )


def _bin_change_mask(bins: np.ndarray) -> np.ndarray:
    """Return whether each row's bin differs from the previous row's, for every feature."""
    changed = np.ones(bins.shape, bool)
    changed[:, 1:] = bins[:, 1:] != bins[:, :-1]
    return changed


def size_in_bytes(correction: Correction | LeafMasks) -> int:
    return sum(np.asarray(field).nbytes for field in vars(correction).values())


def broadcast(spark: SparkSession, correction: Correction | LeafMasks) -> Broadcast:
    if size_in_bytes(correction) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size_in_bytes(correction)} bytes is too large to send to every worker"
        )
    ship_library(spark)
    return spark.sparkContext.broadcast(correction)


def correction_seconds(
    spark: SparkSession,
    corrections: Sequence[Correction | None],
    which: Column,
    features: Sequence[Column | str],
    encode: Callable[[np.ndarray, Sequence[pa.Array]], np.ndarray] | None = None,
) -> Column:
    """Score each row with the model at index ``which`` in ``corrections``, returning 0 if there is none.

    Models are broadcast separately, so a worker loads only those for the airports it processes.
    If given, ``encode`` converts a batch's model indices and raw columns into the models' feature matrix.
    """
    broadcasts = {
        index: broadcast(spark, optimize_for_scoring(model))
        for index, model in enumerate(corrections)
        if model
    }
    if not broadcasts:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def predict_correction(*columns: pa.Array) -> pa.Array:
        model_indices = columns[0].fill_null(-1).to_numpy()
        batch = encode(model_indices, columns[1:]) if encode else as_matrix(columns[1:])
        seconds = np.zeros(len(model_indices))
        for index in broadcasts.keys() & np.unique(model_indices).tolist():
            row_indices = np.flatnonzero(model_indices == index)
            seconds[row_indices] = broadcasts[index].value.predict(
                batch.take(row_indices, axis=0)
            )
        return pa.array(seconds)

    return predict_correction(which, *features)


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in columns]
    )


def build_design_matrix(terms: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Build a matrix with one column per term. Missing numeric values are imputed with 0, as in training."""
    values = features.take(terms[:, 0], axis=1)
    slots = terms[:, 1]
    return np.where((slots == NO_SLOT) & ~np.isnan(values), values, values == slots)
