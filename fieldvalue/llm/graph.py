"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import cut


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on the smallest node it touches."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    `links` has columns a and b of one orderable type. Alternates two star operations until the
    links no longer change; each round is stored in the checkpoint folder.
    """
    current = cut(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = cut(_small_star(_large_star(current)))
