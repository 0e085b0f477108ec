"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with its component's smallest node.

    Alternates two steps until nothing changes. The first ties the larger
    neighbours of each node to its smallest neighbour, the second the smaller
    ones. Edges then form stars around the smallest nodes. The number of rounds
    grows with the logarithm of the longest path. Returns (node, component).
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        edges = materialize(_to_smallest(_larger_neighbours(edges)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return roots.union(edges.select(F.col("a").alias("node"), F.col("b").alias("component")))


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the smallest of the node and its neighbours."""
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    joined = edges.join(smallest, edges["b"] == smallest["node"], "left")
    return joined.select("a", F.coalesce("low", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    joined = edges.join(smallest, edges["a"] == smallest["node"])
    pairs = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return joined.select(F.explode(pairs).alias("p")).select("p.a", "p.b").where("a <> b").distinct()
