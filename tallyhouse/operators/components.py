"""Connected components by alternating large-star and small-star steps.

The steps rewire edges towards each neighbourhood's smallest node while preserving
connectivity, and shorten long chains geometrically (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.session import materialize


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    That root node has no output row. Every iteration is materialized to shared storage, so losing an executor
    only requires recomputing part of one iteration.
    """
    edges = input_edges.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("parent"),
    )
    while True:
        edges = materialize(edges.filter("node != parent").distinct(), "components")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"),
        F.bool_or(F.expr("neighbour < node")).alias("has_parent"),
    )
    return degrees.filter("has_parent AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    with_min_neighbour = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["neighbour"], smallest=(F.min, "neighbour")
    )
    larger_neighbours = with_min_neighbour.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(node, smallest) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], ["parent"], smallest=(F.min, "parent")
    )
    return with_min_parent.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
