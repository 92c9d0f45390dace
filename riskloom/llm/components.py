"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.runtime.scratch import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    The smallest node itself has no output row. The number of iterations is logarithmic in the size of
    the largest component. Each step is an aggregation and a lookup join, so no task collects all edges
    of a high-degree node. Each iteration is materialized to shared storage.
    """
    edges = materialize_as_table(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    return edges


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's in-memory edges to at most one per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to the parent's smallest neighbour."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    src = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, min_parents, ["node"])
        .select(src.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").count() == 0
