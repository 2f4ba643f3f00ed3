"""Connected components of a link table, by alternating star contraction.

Each turn rewires every node to the smallest node it knows of, first through its
larger neighbours and then through its smaller ones, until only stars are left.
The number of turns grows with the logarithm of the longest chain.  A hub with
very many links is combined before the shuffle and only ever probed by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.llm.steps import written


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_on_smallest(both: DataFrame, links: DataFrame) -> DataFrame:
    """Join each node of ``links.node`` with the smallest node among itself and its neighbours in ``both``."""
    smallest = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; ``component`` is its smallest member.

    Links are undirected; nulls, repeats and links of a node with itself are ignored.
    """
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = written(edges.where("a > b").distinct(), "links")
    seen = _fingerprint(edges)
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        both = both.union(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        large = _hang_on_smallest(both, larger).select(F.col("other").alias("a"), F.col("root").alias("b"))
        # A node that is not a local minimum keeps its own link to the smallest node it knows of.
        own = both.groupBy("node").agg(F.min("other").alias("b")).where("b < node").select(F.col("node").alias("a"), "b")
        large = written(large.union(own).where("a > b").distinct(), "links")
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = _hang_on_smallest(down, down)
        small = small.select(F.col("other").alias("a"), F.col("root").alias("b")).union(
            small.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
        edges = written(small.where("a > b").distinct(), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(roots)
