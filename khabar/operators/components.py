"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.sinks.files import written


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest reachable node) for every node of the links a, b.

    Each pass ties the neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones, until every node hangs on the
    smallest of its component.  Passes grow with the logarithm of the longest
    chain.  Links may repeat and lead from a node to itself.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(below, "a")
        edges = written(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .unionByName(below.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
