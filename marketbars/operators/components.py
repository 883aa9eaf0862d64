"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.hints import prepare_skew_join
from marketbars.sources.scratch import checkpoint


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return edges.join(prepare_skew_join(min_neighbours), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    node_expr = "if(neighbour = lowest, node, neighbour) AS node"
    return (
        _with_min_neighbour(edges)
        .selectExpr(node_expr, "lowest AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS points), struct(neighbour AS node, false AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``.

    ``edges`` holds undirected (``node``, ``neighbour``) pairs. Root nodes get no row of their own in the result.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    edges = checkpoint(oriented_edges.filter("node <> neighbour").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "root")
