"""Centrality of news sites and linked hosts: PageRank over the weighted link graph.

With damping ``d`` and ``n`` nodes, the ranks ``x`` solve

    x(v) = (1 - d)/n + d * (sum over edges u->v of x(u) * w(u,v)/out(u) + D/n),

where ``D`` is the rank held by nodes without out-edges.  The same vector, up to scale,
solves ``y = d * P^T y + 1/n`` (``P`` the row-normalised edge weights), which needs no
global sum per step: ``x = y / sum(y)``.  ``y`` is computed by repeated sparse
multiplication (a join and a grouped sum per step), checkpointed every few steps to cut
the lineage, until two checkpoints agree to the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.session import work_dir


def weighted_edges(counts: DataFrame) -> DataFrame:
    """``src, dst, w`` from link counts: site -> host with the number of links, both ends non-NULL."""
    return (
        counts.where(F.col("news_website").isNotNull() & F.col("external_website").isNotNull())
        .groupBy(F.col("news_website").alias("src"), F.col("external_website").alias("dst"))
        .agg(F.sum("num_links").cast("double").alias("w"))
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 1000,
    check_every: int = 3,
    most_edges: int = 1_000_000,
) -> DataFrame:
    """``node, rank`` for every node of the weighted edge list ``src, dst, w``; ranks sum to 1.

    The transition weights are hash-partitioned by source once and checkpointed with that
    partitioning.  The edges of a source are split into slots of about ``most_edges``, and its rank
    is sent to each of them, so that no task gets all edges of a very large site.  A step shuffles
    the ranks, one row for each node and slot, and the contributions per destination.  Raises ``RuntimeError`` if the ranks have not settled to
    ``tol`` after ``max_iter`` steps; unsettled ranks are never returned.
    """
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = (F.floor(F.count(F.lit(1)) / most_edges) + 1).cast("int")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"), slots.alias("slots"))
    trans = (
        edges.join(out_w, "src")
        .select("src", F.pmod(F.xxhash64("dst"), "slots").cast("int").alias("slot"), "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src", "slot")
        .checkpoint(eager=True)
    )
    nodes = (
        out_w.select(F.col("src").alias("node"), "slots")
        .union(trans.select(F.col("dst").alias("node"), F.lit(0)))
        .groupBy("node")
        .agg(F.max("slots").alias("slots"), F.lit(0.0).alias("c"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = 1.0 / n

    def step(y: DataFrame) -> DataFrame:
        sent = y.where("slots > 0").select(F.col("node").alias("src"), F.explode(F.expr("sequence(0, slots - 1)")).alias("slot"), "r")
        contrib = trans.join(sent, ["src", "slot"]).select(
            F.col("dst").alias("node"), F.lit(0).alias("slots"), (F.col("p") * F.col("r")).alias("c")
        )
        summed = contrib.unionByName(nodes).groupBy("node").agg(F.max("slots").alias("slots"), F.sum("c").alias("c"))
        return summed.select("node", "slots", (F.lit(base) + F.lit(damping) * F.col("c")).alias("r"))

    y = nodes.select("node", "slots", F.lit(base).alias("r"))
    done = 0
    while done < max_iter:
        nxt = y
        for _ in range(check_every):
            nxt = step(nxt)
        nxt = nxt.checkpoint(eager=True)
        done += check_every
        change = (
            nxt.alias("a")
            .join(y.alias("b"), "node")
            .agg(F.max(F.abs(F.col("a.r") - F.col("b.r")) / F.col("a.r")).alias("d"))
            .first()["d"]
        )
        y = nxt
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks have not converged after {done} steps; raise max_iter or tol")
    total = y.agg(F.sum("r").alias("t")).first()["t"]
    return y.select("node", (F.col("r") / F.lit(total)).alias("rank"))
