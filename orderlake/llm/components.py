"""Connected components of a graph given by its links, by alternating star contractions.

Each round connects every node's larger neighbours, then its smaller ones, to the smallest
node next to it. The links shrink to stars around the smallest node of each component after
a number of rounds that grows with the logarithm of the graph. Rounds are written to the
shared folder; only two numbers a round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """links: columns a and b (long). Returns node and component, its smallest node, for every node but the smallest.

    Links to null or to the node itself are ignored.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    mark_of = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
    last, mark = None, mark_of(now)
    while mark != last:
        both = now.union(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
        large = now.join(least, "lo").select("hi", F.least("lo", "least").alias("lo")).distinct()
        below = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(below, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        now = stored(small.union(below).distinct(), "links")
        last, mark = mark, mark_of(now)
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
