"""Labelled-corpus operators: cap, shuffle, split, preview, merge, label checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khabar.functions.text import normalize_arabic, strip_whitespace
from khabar.operators.ordering import global_row_number, top_k

PLACEHOLDER_TITLE = "No title"


def keep_titled_corpus(df: DataFrame) -> DataFrame:
    """Corpus rows that have a title (possibly empty)."""
    return df.where(F.col("title").isNotNull())


def cap_per_group(df: DataFrame, n: int = 500, group: str = "topic",
                  order: tuple = ("crawled_at", "row_id")) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; ``rank`` is 1-based."""
    return top_k(df, n, list(order), rank_name="rank", group=[group])


def seeded_order_key(key: Column, seed: int = 42) -> Column:
    """A pseudo-random 64-bit sort key that depends only on the seed and the key."""
    return F.xxhash64(F.lit(seed), key)


def shuffle_corpus(df: DataFrame, key: str = "row_id", seed: int = 42) -> DataFrame:
    """Add ``seq``: a seeded permutation 1..N, identical on every run and layout."""
    keyed = df.withColumn("_k", seeded_order_key(F.col(key), seed))
    return global_row_number(keyed, ["_k", key], "seq").drop("_k")


def split_bucket(title: Column, seed: int = 42) -> Column:
    """0..99: the first 8 hex digits of MD5('<seed>:' + title) modulo 100."""
    digest = F.md5(F.encode(F.concat(F.lit(f"{seed}:"), title), "UTF-8"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_corpus(df: DataFrame, train_percent: int = 80, seed: int = 42, key: str = "title") -> DataFrame:
    """Add ``bucket`` and ``side`` ('train' below ``train_percent``, else 'test').

    Hashing the title keeps every copy of a title on one side, and the split
    does not depend on partitioning.  Rows with a null key are left out.
    """
    return (df.where(F.col(key).isNotNull())
            .withColumn("bucket", split_bucket(F.col(key), seed))
            .withColumn("side", F.when(F.col("bucket") < train_percent, "train").otherwise("test")))


def train_test(df: DataFrame, train_percent: int = 80, seed: int = 42):
    """The (train, test) sides of :func:`split_corpus`."""
    split = split_corpus(df, train_percent, seed)
    return split.where(F.col("side") == "train"), split.where(F.col("side") == "test")


def preview_rows(df: DataFrame, columns: list, order: list, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` with the chosen columns, values untouched."""
    return df.orderBy(*order).limit(n).select(*columns)


def merge_harvests(frames: list) -> DataFrame:
    """UNION ALL of crawl outputs by column name; every row kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_distinct(df: DataFrame) -> DataFrame:
    """One row per (stripped title, topic): the first crawled, with the group's size.

    The choice is an aggregate (minimum of (crawled_at, row_id)), so a hot
    headline is combined map-side before the shuffle.
    """
    return (df.where(F.col("title").isNotNull())
            .withColumn("_t", strip_whitespace("title"))
            .groupBy("_t", "topic")
            .agg(F.min(F.struct("crawled_at", "row_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.row_id").alias("row_id"), F.col("_t").alias("title"), "topic", "copies"))


def titles_for_topic(df: DataFrame, topic: str = "sport") -> DataFrame:
    """Titles filed under exactly ``topic``, with ``seq``, their rank by row_id."""
    chosen = df.where(F.col("topic") == F.lit(topic)).select("row_id", "title")
    return global_row_number(chosen, ["row_id"], "seq")


def conflicting_labels(df: DataFrame) -> DataFrame:
    """Stripped titles (placeholder excluded) that carry two or more topics."""
    t = strip_whitespace("title")
    return (df.where(F.col("title").isNotNull())
            .withColumn("_t", t)
            .where(F.col("_t") != F.lit(PLACEHOLDER_TITLE))
            .groupBy("_t")
            .agg(F.sort_array(F.collect_set("topic")).alias("topics"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("topics") >= 2)
            .select(F.col("_t").alias("title"), "topics", "rows"))


def normalize_titles(df: DataFrame, col: str = "title", out: str = "norm_title") -> DataFrame:
    """Rows with a title, with its Arabic normalization added as ``out``."""
    return df.where(F.col(col).isNotNull()).withColumn(out, normalize_arabic(col))


def normalized_duplicates(df: DataFrame) -> DataFrame:
    """Normalized titles shared by at least two distinct raw spellings."""
    return (normalize_titles(df)
            .groupBy("norm_title")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("title").alias("raw_forms"),
                 F.count_distinct("topic").alias("topics"))
            .where(F.col("raw_forms") >= 2))


def headlines_with_topics(df: DataFrame) -> DataFrame:
    """One row per headline of ``title, topic, origin``, however it is spelt.

    Gives ``norm_title``, one of its titles, the ``topics`` it is filed under,
    its rows of origin ``corpus`` and ``page``, and whether all of them are
    ``agreed`` on one topic (a missing topic is none).  Missing, empty and placeholder titles are left out.
    """
    return (normalize_titles(df)
            .where(~F.col("norm_title").isin("", PLACEHOLDER_TITLE))
            .groupBy("norm_title")
            .agg(F.min(strip_whitespace("title")).alias("title"),
                 F.sort_array(F.collect_set("topic")).alias("topics"),
                 F.every(F.col("topic").isNotNull()).alias("labelled"),
                 F.count_if(F.col("origin") == "corpus").alias("corpus_rows"),
                 F.count_if(F.col("origin") == "page").alias("page_rows"))
            .withColumn("agreed", F.col("labelled") & (F.size("topics") == 1))
            .drop("labelled"))
