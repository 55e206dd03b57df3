"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.session import materialize

EDGES_PER_TASK = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Input edges point from a `node` to a smaller `parent`. Roots are omitted from the result.
    Each iteration points a node at its smallest parent's smallest parent (pointer jumping) and
    redirects its other edges to merge the trees. The edge count never grows, and path lengths
    halve. Both sides of the joins are checkpointed so that Spark can split a skewed root key.
    """
    edges_df = materialize(edges_df.select("node", "parent").distinct())
    # Most documents have no edges, so use far fewer partitions than the session's shuffle setting.
    num_partitions = edges_df.count() // EDGES_PER_TASK + 1
    edges_df = edges_df.coalesce(num_partitions)
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("smallest")
    while True:
        min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
        min_parents_df = materialize(min_parents_df.coalesce(num_partitions))
        joined_df = edges_df.join(min_parents_df, "node").join(
            min_parents_df.toDF("parent", "grandparent"), "parent", "left"
        )
        src = F.when(parent == min_parent, node).otherwise(min_parent)
        dst = F.coalesce("grandparent", "parent")
        has_changed = (parent != min_parent) | F.isnotnull("grandparent")
        edges_df = materialize(
            joined_df.filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .agg(F.bool_or(has_changed).alias("moved"))
            .coalesce(num_partitions)
        )
        if not edges_df.agg(F.bool_or("moved")).first()[0]:
            return edges_df.select("node", parent.alias("root"))


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
