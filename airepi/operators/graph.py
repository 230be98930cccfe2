"""Graphs as DataFrames: weighted PageRank by power iteration, shortest distances by relaxation.

Each iteration of the ranking is one join of the current ranks with the edge list on the
source node and one aggregation by target node, so work per iteration is
linear in edges and nodes. Ranks are persisted every iteration and
checkpointed to the shared folder every ``checkpoint_every`` iterations,
which bounds the lineage a lost executor would have to replay.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.session import shared_dir


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank of a directed graph with weighted edges.

    ``edges`` has columns src, dst, weight (weight > 0; repeated pairs are
    summed). The result has one row per node on an edge: node, rank. Ranks
    sum to 1 and satisfy rank(v) = (1 - d)/N + d * (sum over u->v of
    rank(u) * w(u,v) / out(u) + dangling/N), where dangling is the rank of
    nodes without out-edges. Iteration stops when the L1 change of an
    iteration is below ``tol``; ranks that have not settled after ``max_iter``
    iterations raise an error.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    links = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        links.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    )
    nodes = (
        transitions.select(F.col("src").alias("node"))
        .union(transitions.select(F.col("dst").alias("node")))
        .distinct()
        .join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).persist(StorageLevel.MEMORY_AND_DISK)
    lost = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        received = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(transitions, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("received"))
        )
        base = (1.0 - damping) / n + damping * lost / n
        new = (
            received.join(nodes, "node", "right")
            .select("node", "dangling", (F.lit(base) + damping * F.coalesce("received", F.lit(0.0))).alias("rank"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        if i % checkpoint_every == 0:
            kept, new = new, new.checkpoint(eager=True)
            kept.unpersist()
        # One action per iteration: the L1 change and the next iteration's dangling mass.
        stats = (
            new.alias("a")
            .join(ranks.alias("b"), "node")
            .agg(
                F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))).alias("change"),
                F.sum(F.when(F.col("a.dangling"), F.col("a.rank")).otherwise(0.0)).alias("lost"),
            )
            .first()
        )
        ranks.unpersist()
        ranks = new
        lost = stats["lost"] or 0.0
        if stats["change"] < tol:
            settled = ranks.select("node", "rank").checkpoint(eager=True)
            ranks.unpersist()
            return settled
    ranks.unpersist()
    raise RuntimeError(f"ranks still change by {stats['change']:.3g} after {max_iter} iterations; the limit is {tol:.3g}")


def shortest_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Length of the shortest path from the nodes of ``source`` to every node they reach.

    ``edges`` has columns src, dst and length (above 0), ``source`` a column node.
    Every round follows the edges that leave nodes whose distance has just
    fallen, so the work is done when none falls any more: after at most as many
    rounds as the longest of the shortest paths has edges.
    """
    shared_dir(edges.sparkSession)
    links = edges.select("src", "dst", "length").checkpoint(eager=True)
    known = source.select("node", F.lit(0.0).alias("distance")).distinct().checkpoint(eager=True)
    moved = known
    while not moved.isEmpty():
        reached = (
            moved.join(links, F.col("node") == F.col("src"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(F.col("distance") + F.col("length")).alias("found"))
        )
        merged = known.join(reached, "node", "full").select(
            "node",
            F.least("distance", "found").alias("distance"),
            (F.col("distance").isNull() | (F.col("found") < F.col("distance"))).alias("fell"),
        ).checkpoint(eager=True)
        known, moved = merged.select("node", "distance"), merged.where("fell").select("node", "distance")
    return known
