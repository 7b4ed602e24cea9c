"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
per-node min aggregation and a join, so the neighbours of a high-degree node are never collected
in one task. A chain of n nodes converges in about log n steps.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.sources.workspace import checkpoint


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `input_edges` has the same two columns, with root < node on every row. Root nodes have no
    output row of their own.
    """
    edges = checkpoint(input_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def find_local_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Find each node's smallest connected node in memory, given a (2, n_edges) endpoint array."""
    roots = np.arange(n_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root that has no outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("out"), F.count("*").alias("total")
    )
    return degrees.filter("out > 0 AND total > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # AQE only splits a skewed join when neither side is an unmaterialised aggregate.
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
