"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import cut_lineage


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with the smallest neighbour of ``a``, itself included."""
    least = pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return pairs.join(least, "a")


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node named in ``pairs`` (a, b): root is the least node it reaches.

    Every round links neighbours to the least node around them, first outwards and then
    inwards, which shortens paths by a constant factor. A node with many neighbours is never
    gathered: minima are combined before the shuffle and joins may split a hot node. Each
    round is checkpointed, so a lost executor costs one round at most.
    """
    pairs = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.where("a <> b").union(pairs.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _towards_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        inward = _towards_minimum(outward.union(pairs.where("a = b")))
        pairs = cut_lineage(inward.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(inward.select("a", F.col("least").alias("b"))).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        state = now
