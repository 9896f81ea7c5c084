"""Connected components of a graph that may have nodes with very many links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrelift.llm.frames import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``u`` of ``pairs`` (u, v), the smallest among itself and its neighbours, beside each neighbour."""
    least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v); the root is the smallest node of the component.

    Rounds of two steps: each node's larger neighbours are linked to the smallest one it knows, then its
    smaller ones are. Both keep components as they are and flatten them to stars, in a number of rounds that
    grows with the logarithm of the longest chain. Links of a node are never gathered; each step is an
    aggregation and a join.
    """
    edges = written(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))).where("u != v").distinct()
        small = _to_smallest(large)
        stars = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        edges = written(stars.where("u != v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
