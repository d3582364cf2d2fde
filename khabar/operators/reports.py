"""Report aggregates: topic shares, word counts, trends, site mixes, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khabar.functions.text import normalize_arabic, words
from khabar.operators.ordering import top_k


def topic_distribution(df: DataFrame, topic: str = "topic") -> DataFrame:
    """Rows per topic and each topic's share of all rows (null topic is a group)."""
    counts = df.groupBy(topic).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def shares_within(counts: DataFrame, group: list, n: str = "n") -> DataFrame:
    """Add ``share`` = n / group total over an already aggregated (small) table."""
    return counts.withColumn("share", F.col(n) / F.sum(n).over(Window.partitionBy(*group)))


def word_frequencies(df: DataFrame, k: int = 50, columns: tuple = ("title", "topic")) -> DataFrame:
    """Top ``k`` words of the text ``title + ' ' + topic`` over all rows.

    Null parts contribute nothing.  Ties are broken by the word in code-point
    order; ``rank`` is 1..k.
    """
    parts = [F.coalesce(words(c), F.array().cast("array<string>")) for c in columns]
    exploded = df.select(F.explode(F.concat(*parts)).alias("word"))
    counts = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.desc("n"), F.col("word")], rank_name="rank")


def daily_trends(df: DataFrame, ts: str = "crawled_at", width: str = "1 day", topic: str = "topic") -> DataFrame:
    """Rows per topic in UTC-aligned tumbling windows of ``width``."""
    return (df.groupBy(F.window(ts, width).alias("w"), topic)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), topic, "n"))


def site_topic_mix(corpus: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of each topic within each site's labelled rows."""
    cats = categories.select("category_id", "site_id")
    counts = (corpus.join(cats, "category_id")
              .groupBy("site_id", "topic").agg(F.count(F.lit(1)).alias("n")))
    return shares_within(counts, ["site_id"])


def top_titles(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most repeated titles with their share of all records."""
    counts = records.groupBy("title").agg(F.count(F.lit(1)).alias("records"))
    total = counts.select(F.sum("records")).scalar()
    return (top_k(counts, k, [F.desc("records"), F.col("title")], rank_name="rank")
            .withColumn("share", F.col("records") / total))


def cross_source_titles(records: DataFrame) -> DataFrame:
    """Stripped titles seen under two or more sources."""
    from khabar.functions.text import strip_whitespace

    return (records.withColumn("_t", strip_whitespace("title"))
            .groupBy("_t")
            .agg(F.sort_array(F.collect_set("source")).alias("sources"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("ts").alias("first_ts"))
            .withColumn("n_sources", F.size("sources").cast("long"))
            .where(F.col("n_sources") >= 2)
            .select(F.col("_t").alias("title"), "n_sources", "records", "first_ts", "sources"))


def headline_churn(records: DataFrame) -> DataFrame:
    """Per source and UTC day: records, distinct titles, titles first seen that day, repeats.

    Records are first reduced to one row per (source, title, day), so the
    window that finds each title's first day runs over days, not over the
    (possibly very many) records of a breaking headline.
    """
    daily = (records.withColumn("day", F.to_date("ts"))
             .groupBy("source", "title", "day").agg(F.count(F.lit(1)).alias("n")))
    first = F.min("day").over(Window.partitionBy("source", "title"))
    flagged = daily.withColumn("is_new", F.col("day") == first)
    return (flagged.groupBy("source", "day")
            .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("titles"),
                 F.count_if("is_new").alias("new_titles"))
            .withColumn("repeat_titles", F.col("titles") - F.col("new_titles")))


def emerging_words(records: DataFrame, stop_words: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """day, rank, word, titles, share, before: the ``k`` words whose share of a day's headlines rose most.

    ``before`` is the share in the preceding ``days`` calendar days taken
    together; without a headline in them a day gives no rows.  Headlines are
    the day's distinct normalized titles.  All words of a day have the same two
    denominators, so rises are compared exactly by their numerators.
    """
    titles = (records.select(F.to_date("ts").alias("day"), normalize_arabic("title").alias("text"))
              .where("text != ''").distinct())
    counts = (titles.select("day", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
              .groupBy("day", "word").agg(F.count(F.lit(1)).alias("titles")))
    stops = stop_words.select(F.lower(normalize_arabic("word")).alias("stop")).distinct()
    number = F.unix_date("day")
    # One row a day, so a single task sees no more than the calendar.
    preceding = Window.orderBy(number).rangeBetween(-days, -1)
    totals = titles.groupBy("day").agg(F.count(F.lit(1)).alias("all")).withColumn("all_before", F.sum("all").over(preceding))
    of_word = Window.partitionBy("word").orderBy(number).rangeBetween(-days, -1)
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    rises = (counts.join(stops, F.lower("word") == F.col("stop"), "left_anti")
             .withColumn("titles_before", F.coalesce(F.sum("titles").over(of_word), F.lit(0)))
             .join(totals.where("all_before > 0"), "day")
             .withColumn("rise", wide("titles") * wide("all_before") - wide("titles_before") * wide("all")).where("rise > 0"))
    return top_k(rises, k, [F.desc("rise"), F.col("word")], "rank", group=["day"]).select(
        "day", F.col("rank").cast("int"), "word", "titles", (F.col("titles") / F.col("all")).alias("share"),
        (F.col("titles_before") / F.col("all_before")).alias("before"))
