"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamefold.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "of")
    others = edges.join(low, F.col("a") == F.col("of")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(low.select(F.col("of").alias("a"), F.col("low").alias("b")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is tied to one smaller node at most, and none is tied to those."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 and up + down > 1").count()


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node but the roots.

    ``links`` has two columns of whole numbers, in any order and with repeats.  Stars are
    joined into larger ones until none touch, which takes a number of steps that
    grows with the logarithm of the longest chain.
    """
    one, other = (F.col(c) for c in links.columns)
    edges = scratch.keep(links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).where("a > b").distinct())
    while not _are_stars(edges):
        following = scratch.keep(_small_star(_large_star(edges).distinct()).distinct())
        scratch.drop(edges)
        edges = following
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
