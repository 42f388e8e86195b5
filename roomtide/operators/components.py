"""Connected components of an undirected graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The iteration count grows with the logarithm of the graph's size
rather than its diameter. No iteration increases the edge count or collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from roomtide.operators.skew import skew_aware_aggregate
from roomtide.sources.storage import TempTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns and one row per edge.
    """
    src, dst = edges.columns
    checkpoints = TempTables(edges.sparkSession, "stars")
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    stars = checkpoints.add(oriented_edges.filter(col("node") != col("root")))
    while not _is_star_forest(stars):
        stars = checkpoints.replace(_small_star(_large_star(stars)))
    return stars


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "root"), ("root", "node")]
    edge_structs = [
        struct(col(src).alias("centre"), col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*edge_structs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_neighbours = skew_aware_aggregate(
        symmetric_edges, ["centre"], F.min("neighbour").alias("least")
    )
    larger_neighbours = symmetric_edges.filter(col("neighbour") > col("centre")).join(
        min_neighbours, "centre"
    )
    root = least("centre", "least").alias("root")
    return larger_neighbours.select(col("neighbour").alias("node"), root).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = skew_aware_aggregate(edges, ["node"], F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    new_edges = edges.join(min_neighbours, "node").select(
        src.alias("node"), col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return node_stats.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()
