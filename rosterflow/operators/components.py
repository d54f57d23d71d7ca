"""Connected components of a graph whose links only Spark holds, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.where("b > a").join(least, "a")
    return moved.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a")
    down = moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) with a link to another; root is the smallest node.

    Links go either way and may repeat; nulls and links of a node to itself are left out. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
