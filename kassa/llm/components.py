"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every linked node: ``node`` and ``component``.

    Links are pairs of numbers in columns ``a`` and ``b``, in either order and
    repeated at will.  Each pass writes the links to the shared folder, and only
    their count and a checksum reach the driver, which stops when a pass changes
    nothing.  The passes grow with the logarithm of a chain's length; nodes
    without a link are not in the result.
    """
    x, y = F.col(a), F.col(b)
    links = staged(links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        links = staged(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
