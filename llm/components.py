"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import checkpointed


def _link_all_to_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of those neighbours."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(smallest, "a").where("b != low").select("b", "low")
    return moved.union(smallest).toDF("a", "b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node `a` has a single link, and to a node that is no `a` itself."""
    ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg((F.sum("down") + F.max("up")).alias("links")).where("links > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) of every node that has a link.

    Two alternating steps turn each component into a star around its root in a number of rounds that grows
    with the logarithm of the graph's size; links that form such stars already need none. Both steps work on sums
    per node, so a node with many links is no obstacle. `links` has two columns of the same type; loops and
    repeated links do no harm.
    """
    links = checkpointed(links.toDF("a", "b").where("a != b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(links):
        links = checkpointed(_link_smaller_to_smallest(_link_all_to_smallest(links)))
    return links.toDF("node", "root").union(links.select("b", "b").distinct())
