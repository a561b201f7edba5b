"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free hash of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id (component) that each node of the (a, b) edges can reach.

    Each round links every node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left; their
    number of rounds grows with the logarithm of the longest path.  Minima are
    added up before the shuffle, and joins on a busy node are split by Spark.
    Nodes without edges are not returned.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(smallest.select("a", "low")).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
