"""Jobs over the labelled headline corpus (``topic_corpus``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khabar.operators import corpus as C
from khabar.operators import reports as R
from khabar.session import ensure_timezone
from khabar.sources.tables import read_table


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_timezone(spark)
    return read_table(spark, data_dir, "topic_corpus")


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per topic and share of all rows, as the report's pie shows."""
    return R.topic_distribution(_corpus(spark, data_dir).select("topic"))


def title_word_frequencies(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top k words of every title followed by its topic (the word cloud's text)."""
    return R.word_frequencies(_corpus(spark, data_dir), k).select("word", "n", F.col("rank").cast("int"))


def topic_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per topic per UTC day of crawl."""
    return R.daily_trends(_corpus(spark, data_dir))


def cap_titles_per_topic(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """At most n rows per topic, the earliest crawled (crawled_at, then row_id)."""
    capped = C.cap_per_group(_corpus(spark, data_dir), n)
    return capped.select("row_id", "topic", F.col("rank").cast("int"), "title")


def shuffle_corpus(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded permutation of the corpus, independent of layout and run."""
    return C.shuffle_corpus(_corpus(spark, data_dir), "row_id", seed).select("row_id", "seq", "title", "topic")


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test assignment by a seeded hash of the title."""
    return C.split_corpus(_corpus(spark, data_dir)).select("row_id", "bucket", "side")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n corpus rows by row_id, title and topic untruncated."""
    return C.preview_rows(_corpus(spark, data_dir), ["row_id", "title", "topic"], ["row_id"], n)


def merge_harvest_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (stripped title, topic), the first crawled, with its copy count."""
    return C.merge_distinct(_corpus(spark, data_dir))


def site_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each topic within each site's labelled rows."""
    return R.site_topic_mix(_corpus(spark, data_dir), read_table(spark, data_dir, "categories"))


def titles_for_topic(spark: SparkSession, data_dir: str, topic: str = "sport") -> DataFrame:
    """Titles filed under one topic (exact match), in stored (row_id) order."""
    return C.titles_for_topic(_corpus(spark, data_dir), topic).select("row_id", "seq", "title")


def conflicting_corpus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training titles that carry more than one topic label."""
    return C.conflicting_labels(_corpus(spark, data_dir))


def normalize_arabic_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized Arabic text of every titled corpus row."""
    return C.normalize_titles(_corpus(spark, data_dir)).select("row_id", "norm_title")


def normalized_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized titles shared by two or more raw spellings."""
    return C.normalized_duplicates(_corpus(spark, data_dir))


def write_corpus_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The corpus written as JSON Lines over whatever was at the target, read back."""
    from khabar.session import work_dir
    from khabar.sinks.files import write_json_lines
    from khabar.sources.corpus import read_corpus

    target = target or work_dir(spark, "corpus_json")
    write_json_lines(_corpus(spark, data_dir).select("row_id", "title", "topic"), target)
    return read_corpus(spark, target)


def topic_report_from_csv(spark: SparkSession, data_dir: str, selected: str = "sport",
                          target: str | None = None) -> DataFrame:
    """Corpus exported as CSV, read back, and reported: topic shares and the selected topic's titles."""
    from pyspark.sql import types as T

    from khabar.session import work_dir
    from khabar.sinks.files import export_csv, read_csv

    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("topic", T.StringType())])
    target = target or work_dir(spark, "report_csv")
    export_csv(_corpus(spark, data_dir).select("title", "topic"), target)
    table = read_csv(spark, target, schema)
    selected_rows = table.where(F.col("topic") == F.lit(selected)).select(F.count(F.lit(1))).scalar()
    return (R.topic_distribution(table)
            .select("topic", "n", F.round("share", 4).alias("share"),
                    selected_rows.alias("titles_for_selected")))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct normalized training titles whose word sets have Jaccard >= 0.8."""
    from khabar.operators.similarity import similar_pairs

    return similar_pairs(_normalized(spark, data_dir))


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_titles(_corpus(spark, data_dir)).where(F.col("norm_title") != F.lit(C.PLACEHOLDER_TITLE))


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story of every normalized title: all rewrites that lead to each other, directly or through others."""
    from khabar.operators import stories

    return stories.story_groups(_normalized(spark, data_dir))
