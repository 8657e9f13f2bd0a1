"""Local and distributed connected components for graphs with 64-bit node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.operators.skew import join_lookup
from whalewatch.storage import stored, workspace

EDGE_SCHEMA = "node bigint, root bigint"


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each non-root node of an in-memory edge list to its component's minimum node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = nodes[parents] != nodes
    return nodes[is_non_root], nodes[parents[is_non_root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum node itself gets no row. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which converge in a logarithmic number of rounds and never increase the
    edge count. Each step is a partial aggregation and a skew-safe join, so the edges of a
    high-degree node are never shuffled to a single task.
    """
    with workspace(edges_df.sparkSession) as scratch:
        edges_df = scratch.store(edges_df.distinct())
        while not _has_converged(edges_df):
            edges_df = scratch.store(
                _large_star(edges_df, scratch.store(_min_root_per_node(edges_df)))
            )
            edges_df = scratch.store(
                _small_star(edges_df, scratch.store(_min_root_per_node(edges_df)))
            )
        return stored(edges_df, "components")


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame, min_roots_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbours and itself."""
    joined_df = join_lookup(
        edges_df, min_roots_df.withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame, min_roots_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_lookup(edges_df, min_roots_df, ["node"])
    return joined_df.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node has exactly one root and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (end, is_node)")
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("links")
    )
    return (
        degrees_df.filter((F.col("is_node") == 1) & (F.col("links") > 1)).count() == 0
    )
