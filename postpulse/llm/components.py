"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step only
needs the minimum neighbour of every node, so adjacency lists are never collected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import is_broadcastable, with_group_aggregates
from postpulse.sources.folders import materialize

# A function that adds the node's minimum neighbour to each edge as the ``smallest`` column.
_Join = Callable[[DataFrame], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list; the root is the component's minimum node.

    Root nodes are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    Each iteration is materialized to the shared folder, and there is no iteration limit.
    """
    src, dst = links.columns
    oriented_edges = _select_edges(links, F.greatest(src, dst), F.least(src, dst))
    edges = materialize(oriented_edges.distinct(), "edges")
    while not _is_forest_of_stars(edges):
        # There are at most twice as many nodes as edges.
        join = (
            _with_min_neighbour_broadcast
            if is_broadcastable(edges.union(edges))
            else _with_min_neighbour_shuffle
        )
        edges = materialize(
            _small_star(_large_star(edges, join), join).distinct(), "edges"
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame, with_min_neighbour: _Join) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = with_min_neighbour(symmetric_edges).filter(
        F.col("neighbour") > F.col("node")
    )
    return _select_edges(
        larger_neighbours, F.col("neighbour"), F.least("node", "smallest")
    )


def _small_star(edges: DataFrame, with_min_neighbour: _Join) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.coalesce(F.nullif(F.col("neighbour"), F.col("smallest")), "node")
    return _select_edges(with_min_neighbour(edges), src, F.col("smallest"))


def _with_min_neighbour_broadcast(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    return edges.join(F.broadcast(min_neighbours), "node")


def _with_min_neighbour_shuffle(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", "neighbour", {"smallest": F.min("neighbour")}
    )


def _select_edges(
    df: DataFrame, larger_node: Column, smaller_node: Column
) -> DataFrame:
    edges = df.select(larger_node.alias("node"), smaller_node.alias("neighbour"))
    return edges.filter(F.col("node") != F.col("neighbour"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0
