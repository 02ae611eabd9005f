"""Compute the connected components of a graph from its edge list.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and a path of n nodes converges
in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.runtime.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same type. Edge direction is ignored.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    graph = materialize(oriented.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(graph):
        previous = graph
        graph = materialize(_small_star(_large_star(graph)).distinct())
        release(previous)
    return graph.toDF("node", "root")


def _find_parents(graph: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour smaller than itself."""
    return graph.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its parent, if it has one."""
    with_parents = lookup_join(graph, {"low": _find_parents(graph, "low")})
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Keep each node's parent edge and reconnect its other smaller neighbours to that parent."""
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    with_parents = lookup_join(graph, {"high": _find_parents(graph, "high")})
    return with_parents.select(child.alias("high"), F.col("parent").alias("low"))


def _is_star_forest(graph: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("is_child"),
    )
    return degrees.filter(F.col("is_child") & (F.col("degree") > 1)).isEmpty()
