"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.stored import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach from it.

    Alternates two steps on the links until they form stars around the roots:
    each node's larger neighbours, then its smaller ones, are linked to its
    smallest neighbour. Rounds grow with the logarithm of the longest path. A
    node's links are never gathered: its smallest neighbour is an aggregate
    that Spark combines before the shuffle, and joins back by key.

    Nodes are longs. Links to itself or to null are left out, repeated links
    count once, and nodes without links are not returned.
    """
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    mark = None
    while True:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi")
        links = stored(smaller.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi != lo")
                       .union(least.select("hi", "least")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        links.select("lo", "lo").distinct())
