import math
from itertools import combinations

import numpy as np
import pytest

from glidepath.llm import queries
from glidepath.llm.grid_join import (
    GridJoinConfig,
    cluster_embeddings,
    iter_candidate_intervals,
)
from tests.llm.corpus import to_multiset, find_connected_components, read_stored_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int, node string, space string"

RNG = np.random.default_rng(1)
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 0.0],
    [math.nan, 1.0, 0.0],
    [math.inf, 1.0, 0.0],
    [1.0, 0.0],
]
ROWS = [
    *(
        (n, vector, n % 2)
        for n, vector in enumerate(RNG.normal(size=(240, 4)).tolist())
    ),
    *((300 + n, [math.cos(n / 4), math.sin(n / 4), 0.0], 2) for n in range(20)),
    *((400 + n, vector, 2) for n, vector in enumerate(EDGE_CASE_VECTORS * 2)),
    *((500 + n, [1.0, 2.0, 3.0], 3) for n in range(60)),
    *[(600, [2.0, 4.0, 6.1], 3), (600, [2.0, 4.0, 6.1], 3), (600, [-1.0, 0.0, 0.0], 3)],
    *[(None, [1.0, 2.0, 3.0], 3), (None, [0.0, -1.0, 0.0], 3)],
    *[(700, [1.0, 2.0, 3.0], None), (701, [1.0, 2.0, 3.0], None)],
]


def compute_expected_clusters(rows, min_cosine):
    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and all(v is not None and math.isfinite(v) for v in vector)
            and any(vector)
        )

    edges = [
        (a, b)
        for (a, (_, x, x_label)), (b, (_, y, y_label)) in combinations(
            [(n, row) for n, row in enumerate(rows) if is_valid(*row[1:])], 2
        )
        if x_label == y_label
        and len(x) == len(y)
        and math.sumprod(x, y) / math.hypot(*x) / math.hypot(*y) >= min_cosine
    ]
    ids = [row[0] for row in rows]
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(
            ids, find_connected_components(ids, edges), strict=True
        )
    ]


@pytest.mark.parametrize(
    "grid",
    [
        GridJoinConfig(),
        GridJoinConfig(min_cosine=0.97, axes=2, block_rows=7, leaf_rows=2),
    ],
)
def test_clusters_match_brute_force(spark, grid):
    vectors_df = spark.createDataFrame(
        [(*row, "clash", "clash") for row in ROWS], SCHEMA
    )
    assert to_multiset(cluster_embeddings(vectors_df, grid)) == to_multiset(
        compute_expected_clusters(ROWS, grid.min_cosine)
    )


def test_distant_intervals_are_pruned():
    grid = GridJoinConfig(min_cosine=0.995, leaf_rows=16)
    points = RNG.uniform(-1, 1, size=(2000, 2))
    points = points[np.lexsort((points // grid.epsilon).T[::-1])]
    num_comparisons = sum(
        len(a) * len(b)
        for a, b in iter_candidate_intervals(points, range(2000), range(2000), grid)
    )
    assert num_comparisons < 0.15 * math.comb(2000, 2)


def test_empty_table(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert to_multiset(
        queries.near_duplicate_embeddings(spark, sample_dir)
    ) == to_multiset(compute_expected_clusters(rows, 0.93))
