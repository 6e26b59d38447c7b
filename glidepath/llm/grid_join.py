"""Near-duplicate vector detection using an epsilon grid order join (Boehm et al., 2001).

Unit vectors have cosine similarity >= t if and only if their distance is at most
epsilon = sqrt(2 - 2t), and projecting onto principal axes never increases that distance. Vectors
are sorted by their cell in an epsilon-wide grid over the leading axes. Each interval of the sorted
sequence then has a small bounding box, and interval pairs more than epsilon apart can be pruned.

The self-join recursively splits and prunes interval pairs, first with Spark joins down to blocks
of bounded size, then locally within each task. The result is exact. Pruning efficiency depends on
how much of the variance the leading axes explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import let
from glidepath.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    matrix_to_list_array,
    to_padded_matrix,
)
from glidepath.llm.links import (
    FINDINGS_SCHEMA,
    LinkAccumulator,
    build_distinct_nodes,
    assign_clusters,
)
from glidepath.llm.moments import MAX_WIDTH, vector_moments
from glidepath.llm.rows import content_key, row_key
from glidepath.session import shuffle_partitions
from glidepath.sources.scratch import Materializer, materialize, workspace

# Each Spark join splits an interval into 2 ** SPLIT_BITS subintervals.
SPLIT_BITS = 4

# Added to epsilon so that floating-point error cannot prune a matching pair.
TOLERANCE = 1e-6

# Number of bits monotonically_increasing_id uses for a row's position within its partition.
POSITION_BITS = 33


@dataclass(frozen=True)
class GridJoinConfig:
    """Grid join settings. ``min_cosine`` is the inclusive link threshold; the rest only affect performance.

    ``axes`` is the number of grid dimensions. Each task joins two blocks of ``block_rows`` vectors
    and compares intervals of up to ``leaf_rows`` by brute force.
    """

    min_cosine: float = 0.93
    axes: int = 8
    block_rows: int = 2048
    leaf_rows: int = 256

    def __post_init__(self) -> None:
        if (
            not -1 <= self.min_cosine <= 1
            or min(self.axes, self.block_rows, self.leaf_rows) < 1
        ):
            raise ValueError(
                "the cosine must lie in [-1, 1], and sizes must be positive"
            )

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + TOLERANCE


def cluster_embeddings(
    vectors: DataFrame, grid: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``, ``label``), returning one row per input row.

    Vectors with the same label and dimension are linked when their double-precision cosine similarity
    is at least ``grid.min_cosine``. Output columns are ``vec_id``, ``n_links`` (number of other rows
    linked directly), ``component_id`` (the smallest id in the connected component; null only if all
    its ids are null) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    A row is never linked if its label is null or its vector is null, empty, zero, or has a null or
    non-finite element. Duplicate rows are linked to each other and all appear in the output. Empty
    input returns no rows, and extra columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(embedding, lambda value: value != 0)
    )
    members = vectors.select(
        F.col("vec_id").alias("id"),
        row_key("vec_id", "embedding").alias("row"),
        F.when(is_valid, content_key("label", "embedding")).alias("content"),
        F.concat_ws(" ", F.size(embedding), F.col("label").cast("string")).alias(
            "space"
        ),
        F.when(is_valid, _l2_normalize(embedding)).alias("vector"),
    )
    with workspace(vectors.sparkSession, "grid-join") as store:
        nodes = store(build_distinct_nodes(members, "space", "vector"))
        sorted_points = _sort_by_grid_cell(
            store(_project_onto_principal_axes(nodes, grid)), grid, store
        )
        tile_assignments = _find_candidate_block_pairs(
            sorted_points, grid, store
        ).selectExpr(
            "space",
            "concat_ws(' ', a, b, space) AS tile",
            "explode(array_distinct(array(a, b))) AS block",
        )
        tiles = sorted_points.join(tile_assignments, ["space", "block"]).drop("space")
        findings = map_groups(
            tiles, "tile", partial(map, partial(_join_tile, grid)), FINDINGS_SCHEMA
        )
        clusters = materialize(
            assign_clusters(members, nodes, findings, store), "embedding-classes"
        )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, scaling by the largest magnitude first to avoid overflow and underflow."""

    def divide(values: Column, scalar: Column) -> Column:
        return let(
            scalar, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    def l2_norm(values: Column) -> Column:
        return F.sqrt(
            F.aggregate(values, F.lit(0.0), lambda total, value: total + value * value)
        )

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return let(divide(vector, max_abs), lambda scaled: divide(scaled, l2_norm(scaled)))


def _project_onto_principal_axes(nodes: DataFrame, grid: GridJoinConfig) -> DataFrame:
    """Add each node's PCA projection as ``point``, fitted on the first ``MAX_WIDTH`` dimensions of all nodes."""
    max_dim = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    width = min(max_dim, MAX_WIDTH)
    top_axes = np.linalg.eigh(
        vector_moments(nodes, "vector", width).covariance
    ).eigenvectors[:, ::-1][:, : grid.axes]
    projection = np.pad(
        top_axes, [(0, max_dim - width), (0, grid.axes - top_axes.shape[1])]
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.columns,
                matrix_to_list_array(
                    to_padded_matrix(batch["vector"], max_dim) @ projection
                ),
            ]

    schema = "space string, node bigint, copies bigint, vector array<double>, point array<double>"
    return map_batches(
        nodes.select("space", "node", "copies", "vector"), project, schema
    )


def _sort_by_grid_cell(
    points: DataFrame, grid: GridJoinConfig, store: Materializer
) -> DataFrame:
    """Sort points by grid cell, adding the sort position (``place``) and a ``block`` id for consecutive rows."""
    sort_keys = [
        "space",
        F.transform("point", lambda value: F.floor(value / grid.epsilon)),
        "node",
    ]
    ordered = points.repartitionByRange(
        shuffle_partitions(points.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    indexed = store(ordered.withColumn("place", F.monotonically_increasing_id()))
    local_block = F.floor(F.col("place") % (1 << POSITION_BITS) / grid.block_rows)
    stride = (indexed.agg(F.max(local_block)).first()[0] or 0) + 1
    return indexed.withColumn(
        "block", F.shiftright("place", POSITION_BITS) * stride + local_block
    )


def _find_candidate_block_pairs(
    sorted_points: DataFrame, grid: GridJoinConfig, store: Materializer
) -> DataFrame:
    """Search each ``space`` top-down for block pairs ``a`` <= ``b`` whose bounding boxes are within epsilon."""
    axes = range(grid.axes)

    def compute_bounds(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("space", interval.alias("block")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in axes)).alias("low"),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in axes)).alias("high"),
        )

    boxes = store(compute_bounds(sorted_points, F.col("block"), "point", "point"))
    last_block = boxes.agg(F.max("block")).first()[0] or 0
    squared_gap = " + ".join(
        f"pow(greatest(a_low[{n}] - b_high[{n}], b_low[{n}] - a_high[{n}], 0), 2)"
        for n in axes
    )
    pairs = boxes.selectExpr("space", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, last_block.bit_length(), SPLIT_BITS)):
        intervals = compute_bounds(boxes, F.shiftright("block", shift), "low", "high")
        for side in ("a", "b"):
            children = intervals.toDF("space", side, f"{side}_low", f"{side}_high")
            children = children.withColumn("whole", F.shiftright(side, SPLIT_BITS))
            pairs = (
                pairs.withColumnRenamed(side, "whole")
                .join(children, ["space", "whole"])
                .drop("whole")
            )
        pairs = store(
            pairs.filter(f"a <= b AND {squared_gap} <= {grid.epsilon**2}D").select(
                "space", "a", "b"
            )
        )
    return pairs


def _join_tile(grid: GridJoinConfig, table: pa.Table) -> Columns:
    """Find the links within one block or between two blocks."""
    tile = table.sort_by("place").combine_chunks().to_batches()[0]
    vectors, points = (
        tile[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("vector", "point")
    )
    blocks = tile["block"].to_numpy()
    left_rows = range(np.count_nonzero(blocks == blocks[0]))
    right_rows = range(left_rows.stop, len(tile)) or left_rows
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    for a, b in iter_candidate_intervals(points, left_rows, right_rows, grid):
        linked = (
            vectors[a.start : a.stop] @ vectors[b.start : b.stop].T >= grid.min_cosine
        )
        left, right = np.nonzero(np.triu(linked, 1) if a == b else linked)
        accumulator.add(left + a.start, right + b.start)
    return accumulator.findings()


def iter_candidate_intervals(
    points: np.ndarray, a: range, b: range, grid: GridJoinConfig
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs that may have points within epsilon. ``a`` and ``b`` must be equal or disjoint."""
    a_points = points[a.start : a.stop]
    b_points = points[b.start : b.stop]
    gaps = np.maximum(
        a_points.min(axis=0) - b_points.max(axis=0),
        b_points.min(axis=0) - a_points.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(min=0)) > grid.epsilon:
        return
    shorter, longer = sorted((a, b), key=len)
    if len(longer) <= grid.leaf_rows:
        yield a, b
        return
    lower = longer[: len(longer) // 2]
    upper = longer[len(longer) // 2 :]
    for pair in (
        [(lower, lower), (lower, upper), (upper, upper)]
        if a == b
        else [(lower, shorter), (upper, shorter)]
    ):
        yield from iter_candidate_intervals(points, *pair, grid)
