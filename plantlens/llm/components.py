"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.shared import saved


def least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b): node, low.

    Each round ties the larger neighbours of every node, then its smaller ones, to the
    smallest of them, until only stars are left. Links stay spread over the cluster, a node
    with very many links is reduced before the shuffle, and each round is written out.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "components")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(least_neighbours(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        larger = saved(larger.distinct(), "components")
        low = least_neighbours(larger)
        smaller = (larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        after = saved(smaller, "components")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            return (links.select(F.col("a").alias("node"), F.col("b").alias("low"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("low"))).distinct())
        links = after
