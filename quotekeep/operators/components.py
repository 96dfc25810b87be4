"""Connected components of a graph, computed by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
roughly halves path lengths, so even long chains converge quickly. A node's minimum neighbour is found
by aggregation, never from an adjacency list, so high-degree nodes cost no more than their edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from quotekeep.workspace import checkpoint_df, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs for a two-column edge list, where ``root`` is the component's smallest node.

    Roots are omitted from the result: a node without a row is its own root.
    """
    src, dst = edges.columns
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    links = checkpoint_df(links.filter(col("node") != col("root")).distinct())
    while not _has_converged(links):
        links = checkpoint_df(_small_star(_large_star(links)))
    return links


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    The result is materialized because Spark only splits a skewed join if no final aggregation runs in the same stage.
    """
    return stored(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    other_neighbours = edges.join(min_neighbours, "node").filter(
        col("root") != col("least")
    )
    return (
        min_neighbours.union(other_neighbours.select("root", "least"))
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select("node", lit(True).alias("upper")).union(
        edges.select("root", lit(False))
    )
    node_stats = endpoints.groupBy("node").agg(
        bool_or("upper").alias("upper"), count("*").alias("links")
    )
    return node_stats.filter(col("upper") & (col("links") > 1)).isEmpty()
