"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.sources.store import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every node of ``edges`` (``a``, ``b``: of one type that can be ordered).

    Every step ties each node to the smallest neighbour of its neighbours, so paths shorten by a constant factor
    until all components are stars.  Each step is stored, which keeps plans short and survives lost executors.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array(F.struct("hi", "m"), F.struct(F.col("lo").alias("hi"), "m"))).alias("e"))
        links = materialize(small.select(F.col("e.hi").alias("hi"), F.col("e.m").alias("lo")).where("hi != lo").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(links.select("lo", "lo").distinct())
