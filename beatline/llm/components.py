"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger node has a single link, to a node that has no smaller neighbour itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns a and b).

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest it knows, until
    all components are stars. The number of rounds grows with the logarithm of the longest chain, and links that
    are stars already need none. A node with very many links costs no more than its rows: they are aggregated
    before the shuffle.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = large.join(_least_neighbour(large), "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                       .unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
