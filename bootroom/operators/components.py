"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and the number of steps grows with the logarithm of a component's size
rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bootroom.operators.skew import with_group_stats
from bootroom.sources.scratch import drop_materialized, materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, other)``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves, including isolated nodes, are omitted from the result.
    """
    canonical_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(canonical_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = materialize(step(edges), "edges")
            drop_materialized(previous_edges)
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    larger_neighbors = with_group_stats(symmetric_edges, ["node"], "other").filter(
        "other > node"
    )
    return larger_neighbors.selectExpr(
        "other AS node", "least(node, group_min) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    edges_with_min = with_group_stats(edges, ["node"], "other")
    return edges_with_min.selectExpr(
        "if(other = group_min, node, other) AS node", "group_min AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
