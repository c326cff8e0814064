"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the node's lowest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_lowest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are tied to the lowest of them."""
    low = _lowest(edges)
    return (edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .where("a <> b").distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) but the roots.

    The root is the smallest node that can be reached.  Large-star and
    small-star steps alternate until every node hangs on its root; the number
    of rounds grows with the logarithm of the longest chain.  Links stay in a
    table throughout, and each round is written to the shared folder.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = None
    while True:
        edges = saved(_small_star(_large_star(edges)))
        reached = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if reached == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = reached
