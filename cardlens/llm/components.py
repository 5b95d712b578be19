"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardlens.functions.lineage import as_table
from cardlens.llm.tables import broadcast_if_small


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) plus ``m``, the smallest of ``a`` and all its neighbours."""
    least = as_table(pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), F.least("a", "m").alias("m")), "smallest-neighbours")
    return pairs.join(broadcast_if_small(least), F.col("a") == F.col("_a")).select("a", "b", "m")


def _mark(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: link every larger neighbour of
    a node, then the node and its smaller neighbours, to the smallest of them.
    The number of rounds grows with the logarithm of the graph's size.
    """
    edges = as_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = as_table(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        small = _to_smallest(large)
        edges = as_table(small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a != b").distinct(), "links")
        if (now := _mark(edges)) == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
