"""Connected components, computed on Spark for a full graph or in memory for one task's edges."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.joins import lookup_join
from tillcast.session import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Alternates large-star and small-star steps (Kiveris et al.,
    2014) until every component is a star, which takes polylogarithmic time and never increases the
    edge count. Neighbors are only aggregated and joins on high-degree nodes are salted, so no task
    holds a full adjacency list.
    """
    a, b, node, root, min_neighbor = map(F.col, ("a", "b", "node", "root", "least"))
    edges_df = _select_edges(pairs_df.filter(a != b), F.greatest(a, b), F.least(a, b))
    while True:
        edges_df = checkpoint(edges_df.distinct())
        neighbors_by_node = edges_df.unionByName(
            _select_edges(edges_df, root, node)
        ).groupBy("node")
        internal_nodes_df = checkpoint(
            neighbors_by_node.agg(
                F.min(root).alias("least"), F.count("*").alias("degree")
            )
            .filter((min_neighbor < node) & (F.col("degree") > 1))
            .select(node.alias("root"), min_neighbor)
        )
        if not internal_nodes_df.count():
            return edges_df

        # Large-star: connect each node's larger neighbors to its minimum neighbor.
        joined_df = lookup_join(edges_df, internal_nodes_df, ["root"], "left")
        edges_df = _select_edges(joined_df, node, F.coalesce(min_neighbor, root))

        # Small-star: connect each node's smaller neighbors to its minimum neighbor.
        multi_root_df = edges_df.groupBy("node").agg(
            F.min(root).alias("least"), F.max(root).alias("root")
        )
        multi_root_df = checkpoint(
            multi_root_df.filter(min_neighbor < root).drop("root")
        )
        joined_df = lookup_join(edges_df, multi_root_df, ["node"], "left")
        edges_df = _select_edges(
            joined_df,
            F.when(min_neighbor < root, root).otherwise(node),
            F.coalesce(min_neighbor, root),
        )


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a flat union-find forest, where ``roots[i]`` is the component minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _select_edges(df: DataFrame, node: Column, root: Column) -> DataFrame:
    return df.select(node.alias("node"), root.alias("root"))
