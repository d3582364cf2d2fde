"""Mergeable approximate statistics for the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.functions.text import words
from khabar.operators.ordering import top_k

# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
# Small groups stay in the sketch's exact coupon list, so counts below a few
# hundred are exact.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: list, value: str, out: str = "approx") -> DataFrame:
    """Approximate distinct ``value`` count per group from a mergeable HLL sketch."""
    return (df.groupBy(*group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias(out)))


def length_quantiles(df: DataFrame, group: list, length_col: str,
                     probs: tuple = (0.5, 0.9, 0.99), names: tuple = ("p50", "p90", "p99")) -> DataFrame:
    """Count and approximate quantiles (actual values from the data) per group."""
    q = F.percentile_approx(length_col, list(probs), QUANTILE_ACCURACY)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


def word_counts(df: DataFrame, text: str = "title") -> DataFrame:
    """Exact occurrences of every word (two-phase aggregate, spills when needed)."""
    return (df.select(F.explode(words(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("est_n")))


def frequent_words(df: DataFrame, k: int = 20, text: str = "title") -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are combined before the shuffle and spill to disk, so memory stays
    bounded for any vocabulary.
    """
    return top_k(word_counts(df, text), k, [F.desc("est_n"), F.col("word")], rank_name="_rank").drop("_rank")
