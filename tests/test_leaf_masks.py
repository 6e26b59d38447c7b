"""Tests for scoring tree ensembles with leaf bitmasks."""

import numpy as np
import pytest

from glidepath.models.corrections import (
    NO_SLOT,
    LeafMasks,
    TreeEnsemble,
    optimize_for_scoring,
)


def generate_random_trees(num_trees, max_depth, split_share=0.9):
    """Generate a random ensemble over two numeric features, one unused feature and one categorical feature."""
    rng = np.random.default_rng(max_depth)
    terms = np.array(
        [(0, NO_SLOT)] * 5 + [(1, NO_SLOT)] * 5 + [(3, slot) for slot in (0, 1, 3)]
    )
    thresholds = np.array([*range(-2, 3), *range(-2, 3), 0.5, 0.5, 0.5])
    children = []

    def build_subtree(depth):
        node = len(children)
        children.append((node, node))
        if depth < max_depth and rng.random() < split_share:
            children[node] = (build_subtree(depth + 1), build_subtree(depth + 1))
        return node

    roots = np.array([build_subtree(0) for _ in range(num_trees)])
    split_indices = rng.integers(len(terms), size=len(children))
    node_values = rng.normal(size=len(children))
    return TreeEnsemble(
        terms,
        thresholds,
        roots,
        split_indices,
        np.array(children),
        node_values,
        np.ones(len(children)),
        max_depth,
    )


@pytest.mark.parametrize("depth", [0, 1, 6, 9])
def test_leaf_mask_predictions_match_tree_traversal(depth):
    rng = np.random.default_rng(0)
    trees = generate_random_trees(120, depth)
    numeric_features = rng.choice(
        [*np.arange(-3, 3.5, 0.5), np.nan, np.inf, -np.inf], (2_000, 3)
    )
    features = np.column_stack(
        [numeric_features, rng.choice([*range(6), np.nan], 2_000)]
    )
    masks = optimize_for_scoring(trees)
    assert isinstance(masks, LeafMasks)
    for batch in (
        features,
        features[np.lexsort(features.T)],
        features[:1],
        features[:0],
    ):
        np.testing.assert_array_equal(masks.predict(batch), trees.predict(batch))


def test_trees_with_many_leaves_fall_back_to_traversal():
    trees = generate_random_trees(2, 10, split_share=1)
    assert optimize_for_scoring(trees) is trees
