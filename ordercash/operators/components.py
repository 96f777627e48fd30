"""Connected components of links between rows, by alternating large and small stars.

Every round moves links towards the smallest node of each neighbourhood, and a few
rounds suffice for any shape of groups. Links never leave Spark, and each round is
a table of its own, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.sources.working import materialise


def _towards_smallest(links: DataFrame, down: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: the smaller ones (``down``) or the larger."""
    both = links if down else links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(smallest, "a")
    if down:
        moved = moved.select(F.col("b").alias("a"), "m").union(smallest.select("a", "m"))
    else:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), "m")
    return moved.filter("a != m").select("a", F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for every node but the roots.

    ``links`` has two columns of numbers, in any order and number; NULLs and loops are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter((a != b)).distinct()
    now, before = materialise(now, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = materialise(_towards_smallest(_towards_smallest(now, down=False), down=True), "links")
