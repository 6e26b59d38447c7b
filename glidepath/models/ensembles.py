"""Helpers for fitting MLlib tree ensembles and extracting their nodes from the JVM."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import BoundedSemaphore, Lock

import numpy as np
from pyspark.ml import regression
from pyspark.sql import DataFrame, SparkSession

from glidepath.models.corrections import MAX_MODEL_BYTES, TreeEnsemble
from glidepath.session import MAX_CONCURRENT_JOBS
from glidepath.sources.filesystem import Folder
from glidepath.sources.scratch import get_shared_folder

# Bytes per node in a ``TreeEnsemble``, and during training (including statistics and serialised copies).
STORED_NODE_BYTES, GROWING_NODE_BYTES = 40, 2_000

_FIT_SEMAPHORE = BoundedSemaphore(MAX_CONCURRENT_JOBS)
_FIT_QUEUE_LOCK = Lock()

# The subset of MLlib's saved ensemble schema needed to extract the nodes.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, rawCount: bigint, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""


def estimate_max_nodes(
    row_count: int, trees: int, max_depth: int, min_leaf_rows: int
) -> int:
    """The size of the largest such ensemble on ``count`` rows. Fails if that is too large to send to the workers."""
    max_nodes = trees * (2 * min(2**max_depth, max(row_count // min_leaf_rows, 1)) - 1)
    if max_nodes * STORED_NODE_BYTES > MAX_MODEL_BYTES:
        raise ValueError(
            f"{trees} trees on {row_count} rows could have {max_nodes} nodes, which is too many for one model; "
            "raise min_leaf_rows, or lower max_depth or sample_share"
        )
    return max_nodes


@contextmanager
def room_to_grow(
    rows: DataFrame, trees: int, max_depth: int, min_leaf_rows: int
) -> Iterator[None]:
    """Block until driver memory can be reserved for the largest ensemble these hyperparameters allow.

    MLlib builds its trees on the driver, so a large fit acquires as many permits as several small ones.
    Raises immediately if the ensemble could become too large to broadcast.
    """
    max_nodes = estimate_max_nodes(rows.count(), trees, max_depth, min_leaf_rows)
    heap_bytes = rows.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    permits = min(
        math.ceil(MAX_CONCURRENT_JOBS * max_nodes * GROWING_NODE_BYTES / heap_bytes),
        MAX_CONCURRENT_JOBS,
    )
    with ExitStack() as stack:
        with _FIT_QUEUE_LOCK:
            for _ in range(permits):
                stack.enter_context(_FIT_SEMAPHORE)
        yield


class _LazyTrees:
    """Stops PySpark from eagerly wrapping every tree, which blocks concurrent fits for seconds per ensemble."""

    @property
    def trees(self) -> list[regression.DecisionTreeRegressionModel]:
        return super().trees


class _ForestModel(_LazyTrees, regression.RandomForestRegressionModel):
    pass


class _BoostedModel(_LazyTrees, regression.GBTRegressionModel):
    pass


class RandomForestRegressor(regression.RandomForestRegressor):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


class GBTRegressor(regression.GBTRegressor):
    def _create_model(self, java_model) -> _BoostedModel:
        return _BoostedModel(java_model)


def extract_trees(
    spark: SparkSession,
    ensemble: _ForestModel | _BoostedModel,
    weights: Sequence[float],
    terms: np.ndarray,
) -> TreeEnsemble:
    """Convert an MLlib ensemble over continuous features, given one weight per tree and one term per feature."""
    nodes = _extract_nodes(spark, ensemble)
    node_idx = np.arange(len(nodes["number"]))[:, None]
    local_children = np.column_stack([nodes["no"], nodes["yes"]])
    splits, split_idx = np.unique(
        np.column_stack([nodes["feature"], nodes["threshold"]]),
        axis=0,
        return_inverse=True,
    )
    return TreeEnsemble(
        terms=terms[splits[:, 0].astype(int)],
        thresholds=splits[:, 1],
        roots=np.flatnonzero(nodes["number"] == 0),
        test=split_idx.ravel(),
        children=np.where(
            local_children < 0,
            node_idx,
            node_idx - nodes["number"][:, None] + local_children,
        ),
        value=nodes["prediction"] * np.take(weights, nodes["tree"]),
        fitting_rows=nodes["fitting_rows"],
        depth=ensemble.getMaxDepth(),
    )


def _extract_nodes(
    spark: SparkSession, ensemble: _ForestModel | _BoostedModel
) -> dict[str, np.ndarray]:
    """Return all nodes sorted by tree and node ID. Saving the model is the only public way to export them in bulk."""
    with Folder(spark, get_shared_folder(spark)).passing_folder("ensemble") as temp_dir:
        ensemble.save(f"{temp_dir}/model")
        saved_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
            f"{temp_dir}/model/data"
        )
        nodes = saved_df.selectExpr(
            "treeID AS tree",
            "nodeData.id AS number",
            "nodeData.prediction AS prediction",
            "nodeData.rawCount AS fitting_rows",
            "nodeData.leftChild AS no",
            "nodeData.rightChild AS yes",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "zeroifnull(get(nodeData.split.leftCategoriesOrThreshold, 0)) AS threshold",
        ).toArrow()
    sorted_nodes = nodes.sort_by([("tree", "ascending"), ("number", "ascending")])
    return {name: sorted_nodes[name].to_numpy() for name in sorted_nodes.column_names}
