"""Connected components of a distributed graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.common import checkpointed


def _to_least(edges: DataFrame) -> DataFrame:
    """Join every edge (a, b) with the least node among ``a`` and its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _clean(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a, b) to ``component``, the least node it can reach.

    Each round hangs a node's larger neighbours, then its smaller ones, on the least node
    around it, until every component is a star about its least node.  The number of rounds
    grows with the logarithm of the longest chain.  Nodes with many neighbours cost one
    pre-aggregated row per task and a join that Spark can split.
    """
    stars = checkpointed(_clean(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    mark = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _clean(_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = _to_least(large)
        stars = checkpointed(
            _clean(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))))
        )
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = now
