"""Global ordering helpers that never funnel a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def range_bucket(col, bounds: list):
    """Number of ``bounds`` (sorted) that are <= ``col``: a binary search as nested CASE."""
    def node(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col >= F.lit(bounds[mid]), node(mid + 1, hi)).otherwise(node(lo, mid))
    return node(0, len(bounds))


def global_row_number(df: DataFrame, order_cols: list, name: str = "seq", parts: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order of ``order_cols`` (a unique key).

    The distributed form of ``row_number() OVER (ORDER BY ...)``, which would
    otherwise run in one task.  Approximate quantiles of the leading (numeric)
    column give ``parts - 1`` range boundaries, computed once and used as
    literals, so every branch of the plan puts a row in the same range.  Each
    range is numbered locally, and the small table of per-range counts gives
    every range its starting offset.
    """
    spark = df.sparkSession
    n_parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lead = order_cols[0] if isinstance(order_cols[0], str) else None
    if lead is None:
        raise ValueError("the leading order column must be named")
    probs = [i / n_parts for i in range(1, n_parts)]
    bounds = df.select(F.percentile_approx(lead, probs, 10_000)).first()[0] if probs else []
    bounds = sorted(set(b for b in (bounds or []) if b is not None))
    if not bounds:
        # At most one distinct leading value: a single range, numbered directly.
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))
    ranged = df.withColumn("_range", range_bucket(F.col(lead), bounds))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a few hundred rows at most.
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    local = Window.partitionBy("_range").orderBy(*order_cols)
    return (ranged.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_start"))


def top_k(df: DataFrame, k: int, order: list, rank_name: str = "rank", group: list | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``group`` when given), ranked 1..k.

    Without groups this is a take-ordered (each partition keeps its own k,
    then k are merged).  With groups, ``row_number() <= k`` lets Spark insert
    a per-partition group limit before the shuffle.
    """
    if group:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
