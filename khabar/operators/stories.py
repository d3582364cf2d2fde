"""Stories over time and across wordings: runs on a front page, title versions, groups of rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khabar.functions.text import strip_whitespace, words
from khabar.operators.components import components
from khabar.operators.similarity import similar_pairs
from khabar.sinks.files import written


def story_runs(records: DataFrame, gap_minutes: int = 90) -> DataFrame:
    """source, title, run_no, first_seen, last_seen and sightings of every stretch without a longer gap.

    Sightings are first reduced to one row per headline and slot of
    ``gap_minutes``.  Two in one slot are never further apart than that, so no
    run is cut, and the window over a headline's slots grows with the calendar,
    not with how often it was seen.
    """
    gap = gap_minutes * 60_000_000
    slots = (records.groupBy("source", "title", F.floor(F.unix_micros("ts") / F.lit(gap)).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")))
    in_time = Window.partitionBy("source", "title").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)) > gap
    numbered = (slots.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("long"))
                .withColumn("run_no", 1 + F.sum("starts").over(in_time)))
    return numbered.groupBy("source", "title", "run_no").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.sum("n").alias("sightings"))


def article_urls(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``url``: the link, with the site's home page before links that start at its root."""
    homes = sites.select(F.col("channel").alias("source"), "home_url")
    from_root = F.col("link").startswith("/") & ~F.col("link").startswith("//") & F.col("home_url").isNotNull()
    url = F.when(from_root, F.concat("home_url", F.substring("link", 2, 1 << 30))).otherwise(F.col("link"))
    return records.join(homes, "source", "left").withColumn("url", url).drop("home_url")


def title_history(records: DataFrame, sites: DataFrame) -> DataFrame:
    """source, url, version, title, valid_from and valid_to of every wording of an article's title.

    Repeats of a title are dropped within each day first and between days
    then, so an article seen very often is spread over its days.
    """
    titled = (article_urls(records.where("length(link) > 0").withColumn("title", strip_whitespace("title")), sites)
              .where("length(title) > 0").withColumn("day", F.to_date("ts")))
    order = ["ts", "partition", "offset"]

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("title").over(Window.partitionBy(*group).orderBy(*order))
        return rows.withColumn("before", before).where("before IS NULL OR before != title").drop("before")

    versions = changes(changes(titled, "source", "url", "day"), "source", "url")
    in_time = Window.partitionBy("source", "url").orderBy(*order)
    return versions.select("source", "url", F.row_number().over(in_time).cast("long").alias("version"), "title",
                           F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to"))


def one_word_links(sets: DataFrame) -> DataFrame:
    """Links a, b that connect all sets which differ in at most one word on either side and share four fifths.

    Each set is entered as it is and without each one of its words.  Sets that
    share an entry of eight words or more are close enough to each other, and
    with fewer words, down to four, to the set that is the entry itself.  All
    are tied to one of them, so a group of any size gives no pairs.
    """
    less_one = F.transform("words", lambda word: F.struct(F.array_remove("words", word).alias("entry"), F.lit(False).alias("whole")))
    entries = (sets.withColumn("words", F.split("word_set", " "))
               .select("word_set", F.inline(F.concat(F.array(F.struct(F.col("words").alias("entry"), F.lit(True).alias("whole"))), less_one)))
               .where("size(entry) >= 4").withColumn("entry", F.array_join("entry", " ")))
    hubs = (entries.groupBy("entry").agg(F.min("word_set").alias("least"), F.max("word_set").alias("most"),
                                         F.max(F.when(F.col("whole"), F.col("word_set"))).alias("itself")).where("least != most")
            .select("entry", F.when(F.size(F.split("entry", " ")) >= 8, F.col("least")).otherwise(F.col("itself")).alias("hub"))
            .where("hub IS NOT NULL"))
    return entries.join(hubs, "entry").select(F.col("word_set").alias("a"), F.col("hub").alias("b")).where("a != b")


def story_groups(titles: DataFrame, text: str = "norm_title") -> DataFrame:
    """``text``, story and titles: the smallest title that links lead to, and how many titles they connect.

    Two titles are linked if their sets of words share four fifths of all the
    words in either.  Titles of the same words count as one until the end.
    Links that one word makes or breaks are found without comparing pairs;
    the others are looked for only between titles not yet connected.
    """
    kept = titles.select(text).distinct().withColumn("word_set", F.array_join(F.array_sort(F.array_distinct(words(text))), " "))
    sets = written(kept.where("word_set != ''").groupBy("word_set").agg(F.min(text).alias("first"), F.count("*").alias("n")), "word-sets")
    near = written(one_word_links(sets), "one-word-links")
    connected = components(near)
    grouped = (sets.join(connected, sets.word_set == connected.node, "left")
               .select("word_set", F.coalesce("component", "word_set").alias("known")))
    far = similar_pairs(grouped, text="word_set", known="known").select(F.col("title_a").alias("a"), F.col("title_b").alias("b"))
    parts = components(near.unionByName(far))
    placed = sets.join(parts, sets.word_set == parts.node, "left").withColumn("part", F.coalesce("component", "word_set"))
    stories = placed.groupBy("part").agg(F.min("first").alias("story"), F.sum("n").alias("titles"))
    return kept.join(placed.select("word_set", "part"), "word_set").join(stories, "part").select(text, "story", "titles")
