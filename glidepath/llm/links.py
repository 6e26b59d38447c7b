"""Cluster rows from a similarity join without materializing all matching pairs.

Rows with identical content are deduplicated into one *node*. The join runs in tasks of bounded size.
For each node, a task emits only the number of rows linked to it within that task and one node it is
connected to. The counts are summed, and the edges are merged into connected components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import Columns
from glidepath.operators.joins import lookup_join
from glidepath.sources.scratch import Materializer

FINDINGS_SCHEMA = "node bigint, links bigint, root bigint"


class LinkAccumulator:
    """Per-task link counts and union-find state. ``row_counts`` is the number of rows each node represents."""

    def __init__(self, nodes: np.ndarray, row_counts: np.ndarray):
        self._nodes, self._copies = nodes, row_counts
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at the given indices. Each pair must be added at most once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def findings(self) -> Columns:
        min_node_ids = self._nodes.copy()
        np.minimum.at(min_node_ids, self._roots, self._nodes)
        has_links = self._links > 0
        return [
            self._nodes[has_links],
            self._links[has_links],
            min_node_ids[self._roots[has_links]],
        ]


def build_distinct_nodes(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate ``members`` (``id``, ``row``, ``content``) into one ``node`` per non-null ``content``.

    Each node has its row count (``copies``), its ``first`` member and that member's ``extra_columns``.
    Node ids are non-deterministic, so materialize the result before using it.
    """
    first = F.min(
        F.struct(F.isnull("id").alias("unnamed"), "id", "row", *extra_columns)
    )
    nodes = (
        members.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(F.count("*").alias("copies"), first.alias("at"))
    )
    return nodes.select(
        F.monotonically_increasing_id().alias("node"),
        "content",
        "copies",
        F.struct("at.unnamed", "at.id", "at.row").alias("first"),
        *(f"at.{name}" for name in extra_columns),
    )


def assign_clusters(
    members: DataFrame, nodes: DataFrame, task_results: DataFrame, store: Materializer
) -> DataFrame:
    """Assign each member to a cluster and count its links.

    Returns ``id``, ``row`` and ``n_links``, plus ``class_id`` and ``class_row``, which identify the
    cluster's first member. Members of the same node are all linked to each other. A member with null
    content forms a singleton cluster.
    """
    task_results = store(task_results)
    link_counts = task_results.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = store(
        nodes.join(link_counts, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(
            connected_components(task_results.select("node", "root"), store),
            "node",
            "left",
        )
        .select(
            "content",
            "first",
            F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    clusters = store(
        lookup_join(linked_nodes.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )
    return lookup_join(
        members.select("id", "row", "content"),
        clusters,
        ["content"],
        "left",
        spread_by="row",
    ).select(
        "id",
        "row",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first.id", "id").alias("class_id"),
        F.coalesce("first.row", "row").alias("class_row"),
    )


def connected_components(pairs: DataFrame, store: Materializer) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node id in its ``component``.

    The minimum node itself is omitted from the result. Large-star and small-star steps alternate until
    the graph is a star forest (Kiveris et al., 2014). A path of length n takes about log(n) steps.
    """
    pairs = pairs.toDF("a", "b").filter("a != b")
    edges = store(
        pairs.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        large_star = lookup_join(
            edges, min_neighbours, ["low"], "left", spread_by="high"
        )
        edges = store(
            large_star.select("high", F.coalesce("lowest", "low").alias("low"))
        )
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = lookup_join(edges, min_neighbours, ["high"], spread_by="low")
        edges = store(
            small_star.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the higher endpoint of every edge has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, higher)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(higher) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )
