"""Connected components of a graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tables import stored


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Lowest of each node and its neighbours; combined in each task before the shuffle."""
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest node (``root``) that each ``node`` of the ``a``, ``b`` edges can reach.

    Alternates two steps until nothing changes: every node hands its higher neighbours
    to the lowest one it knows, then its lower ones. Each step halves the distance to the
    root or better, so the number of steps grows with the logarithm of the longest path. Nodes
    without an edge to another node don't appear; nor do edges with a null end.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(_lowest_neighbour(both), "lowest")
        higher = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(higher.where("u <> v").distinct(), "edges")

        low = stored(_lowest_neighbour(edges), "lowest")
        lower = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(lower.unionByName(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct(), "edges")

        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
