"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger_only`` the neighbours above the node move (and the smallest
    may lie on either side); without it the node and its smaller neighbours do.
    """
    both = links.union(links.select("b", "a")) if larger_only else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` has the integer columns a and b, in any direction, repeated or
    not. Rounds of the alternating star algorithm turn every component into a
    star around its smallest node; the rounds grow with the logarithm of the
    component's size. A hub's links are rows, never one group in memory, and
    every round is stored, so lineage stays short.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, links.agg(mark).first()[0]
    while before != now:
        links = stored(_to_smallest(_to_smallest(links, larger_only=True), larger_only=False), "links")
        before, now = now, links.agg(mark).first()[0]
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
