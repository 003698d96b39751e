"""PageRank over an edge table.

Follows Page, Brin, Motwani and Winograd (1999): distinct edges with
self-loops kept, every endpoint a node, ranks starting at 1/N and, at each
step, ``rank' = (1-d)/N + d * (incoming + D/N)`` where ``incoming`` sums
``rank(src)/outdegree(src)`` over in-edges and D is the rank held by nodes
without out-edges.  Ranks always sum to 1.

Each step is a join of the weighted edges with the current ranks followed by
a sum per destination; partial aggregation combines contributions to a
popular node map-side.  Ranks are checkpointed to the shared checkpoint
folder after every step, which cuts the lineage (the plan would otherwise
double with each step, since ranks are used twice) and makes a lost
executor cost one step, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    iterations: int = 10,
    node_col: str = "node",
    rank_col: str = "rank",
) -> DataFrame:
    """``(node_col, rank_col)`` for every endpoint of ``edges``."""
    links = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where(
        F.col("s").isNotNull() & F.col("d").isNotNull()
    ).distinct().checkpoint(eager=True)
    out_degree = links.groupBy("s").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (
        links.join(out_degree, "s")
        .select("s", "d", (F.lit(1.0) / F.col("deg")).alias("w"))
        .checkpoint(eager=True)
    )
    nodes = links.select(F.col("s").alias("node")).union(links.select(F.col("d").alias("node"))).distinct()
    nodes = nodes.join(out_degree.withColumnRenamed("s", "node"), "node", "left").select(
        "node", (F.col("deg").isNull()).alias("dangling")
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias(node_col), F.lit(0.0).alias(rank_col)).limit(0)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    for _ in range(iterations):
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        incoming = (
            weighted.join(ranks.select(F.col("node").alias("s"), "rank"), "s")
            .groupBy("d")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("incoming"))
        )
        ranks = (
            ranks.join(incoming, ranks["node"] == incoming["d"], "left")
            .select(
                "node",
                "dangling",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("incoming"), F.lit(0.0)) + dangling_mass / F.lit(n))
                ).alias("rank"),
            )
            .checkpoint(eager=True)
        )
    return ranks.select(F.col("node").alias(node_col), F.col("rank").alias(rank_col))
