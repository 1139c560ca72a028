"""Connected components of a graph that doesn't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.sources.staging import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with ``root``, the smallest of ``a`` and its neighbours."""
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    return edges.join(roots, "a")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that isn't its component's smallest.

    Takes edges between ids ``a`` and ``b`` of one type that has an order, in
    any direction, also repeated. Alternates two steps: neighbours larger than
    a node move to its smallest neighbour, then the smaller ones do, until only
    stars are left. The number of steps grows with the logarithm of the longest
    chain, and no node's neighbours are gathered in one place.
    """
    edges = edges.where("a <> b")
    seen = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a <> b").distinct()
        down = _nearest(larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        smaller = down.select(F.col("b").alias("a"), F.col("root").alias("b")).union(down.select("a", "root"))
        edges = stored(smaller.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
