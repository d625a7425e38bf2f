"""Least-hop paths over a directed graph held as an edge DataFrame.

Breadth-first search as repeated joins: every round extends the newest frontier of
(from, to) pairs by one edge and keeps only pairs not reached before. The pair table is
bounded by nodes squared, and every round's frontier is checkpointed into the session's
checkpoint folder so that the lineage stays one round deep and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst",
                  max_rounds: int | None = None) -> DataFrame:
    """(from_port, to_port, hops) for every reachable ordered pair with from != to.

    ``edges`` may hold repeats and self-loops; both are ignored. ``max_rounds`` bounds
    the search depth (None searches until no new pair appears).
    """
    links = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                  .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
                  .distinct()
                  .checkpoint())
    frontier = links.select(F.col("a").alias("from_port"), F.col("b").alias("to_port"))
    reached = frontier.withColumn("hops", F.lit(1)).checkpoint()
    frontier = reached.select("from_port", "to_port")
    hops = 1
    while max_rounds is None or hops < max_rounds:
        step = (frontier.join(links, frontier["to_port"] == links["a"])
                        .select(F.col("from_port"), F.col("b").alias("to_port"))
                        .filter(F.col("from_port") != F.col("to_port"))
                        .distinct()
                        .join(reached.select("from_port", "to_port"), ["from_port", "to_port"],
                              "left_anti")
                        .checkpoint())
        if step.isEmpty():
            break
        hops += 1
        reached = reached.unionByName(step.withColumn("hops", F.lit(hops))).checkpoint()
        frontier = step
    return reached.select("from_port", "to_port", F.col("hops").cast("int").alias("hops"))
