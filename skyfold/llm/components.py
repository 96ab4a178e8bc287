"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.shared import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie each node ``a`` and its neighbours ``b`` to the smallest of them, as edges (larger, smaller)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = edges.join(least, "a")
    return tied


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b) can reach, as (node, component).

    Nodes are re-tied in turns, first the larger neighbours of every node to its
    smallest neighbour and then the smaller ones, until only stars around the
    smallest node of each component remain. The number of turns grows with the
    logarithm of the graph's size. Every turn is stored, no part of the graph
    reaches the driver, and loops and repeated edges do no harm.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    now = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = now.unionAll(now.select(b.alias("a"), a.alias("b")))
        larger = _to_smallest(both).where(b > a).select(b.alias("a"), least.alias("b")).distinct()
        smaller = _to_smallest(larger)
        now = stored(
            smaller.where(b != least).select(b.alias("a"), least.alias("b"))
            .unionAll(smaller.select(a, least.alias("b"))).distinct(),
            "edges",
        )
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return now.select(a.alias("node"), b.alias("component")).unionAll(now.select(b, b).distinct())
