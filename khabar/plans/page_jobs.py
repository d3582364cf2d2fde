"""Jobs over stored page responses (``web_pages``) and their extraction rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khabar.operators import corpus as C
from khabar.operators import extract as X
from khabar.operators.messages import encode_headline, is_titled
from khabar.operators.ordering import top_k
from khabar.session import ensure_timezone, work_dir
from khabar.sinks.files import export_parquet, write_json_lines, written
from khabar.sources.tables import read_table

PAGE_COLUMNS = ["page_id", "site_id", "category_id", "url", "fetched_at", "html"]


def _tables(spark: SparkSession, data_dir: str):
    ensure_timezone(spark)
    return (read_table(spark, data_dir, "web_pages"), read_table(spark, data_dir, "page_rules"),
            read_table(spark, data_dir, "news_sites"))


def read_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored responses with HTTP status exactly 200, columns unchanged."""
    pages, _, _ = _tables(spark, data_dir)
    return X.ok_pages(pages).select(*PAGE_COLUMNS)


def _layout_extract(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    pages, rules, sites = _tables(spark, data_dir)
    return X.extract_headlines(X.pages_of_layout(pages, rules, sites, layout)).select(
        "page_id", "pos", "title", "link")


def extract_attribute_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home pages of attribute-layout sites: first title attribute and link per container."""
    return _layout_extract(spark, data_dir, "attribute")


def extract_anchor_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home pages of anchor-layout sites: stripped link text and href per container."""
    return _layout_extract(spark, data_dir, "anchor")


def extract_split_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home pages of split-layout sites: caption text and separate story link per container."""
    return _layout_extract(spark, data_dir, "split")


def _archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, rules, sites = _tables(spark, data_dir)
    categories = read_table(spark, data_dir, "categories").select("category_id", "topic", "row_cap")
    rows = X.extract_headlines(X.pages_of_layout(pages, rules, sites, None, "category"),
                               keep=["page_id", "category_id", "fetched_at"])
    return rows.join(categories, "category_id")


def extract_archive_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pages: each article card's first heading text, or the rule's placeholder."""
    return _archive_rows(spark, data_dir).select("page_id", "pos", "category_id", "title", "topic")


def harvest_labelled_corpus(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Category pages -> labelled rows capped per category -> JSON corpus (overwritten)."""
    rows = _archive_rows(spark, data_dir)
    cap = read_table(spark, data_dir, "categories").select(F.max("row_cap")).first()[0] or 0
    ranked = top_k(rows, int(cap), [F.col("fetched_at"), F.col("page_id"), F.col("pos")], "_rank",
                   group=["category_id"])
    corpus = ranked.where(F.col("_rank") <= F.col("row_cap")).select(
        "category_id", "topic", "page_id", "pos", "title")
    target = target or work_dir(spark, "harvested_corpus")
    write_json_lines(corpus, target)
    schema = T.StructType([T.StructField("category_id", T.LongType()), T.StructField("topic", T.StringType()),
                           T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("title", T.StringType())])
    return spark.read.schema(schema).json(target)


def build_training_set(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each headline of category pages and earlier crawls once, if all its rows carry one topic.

    Writes the set to ``corpus`` in ``target``, as the JSON corpus that training
    reads, and headlines under several topics to the table ``conflicts`` there.
    """
    crawled = read_table(spark, data_dir, "topic_corpus").select("title", "topic", F.lit("corpus").alias("origin"))
    pages = _archive_rows(spark, data_dir).select("title", "topic", F.lit("page").alias("origin"))
    headlines = written(C.headlines_with_topics(crawled.unionByName(pages)), "headlines")
    target = target or work_dir(spark, "training_set")
    chosen = headlines.where("agreed").withColumn("topic", F.col("topics")[0])
    write_json_lines(chosen.select("title", "topic"), f"{target}/corpus")
    export_parquet(headlines.where("NOT agreed").select("norm_title", "topics", "title", "corpus_rows", "page_rows"), f"{target}/conflicts")
    return chosen.select("norm_title", "topic", "title", "corpus_rows", "page_rows")


def _home_headlines(spark: SparkSession, data_dir: str, keep: list) -> DataFrame:
    pages, rules, sites = _tables(spark, data_dir)
    rows = X.extract_headlines(X.pages_of_layout(pages, rules, sites, None, "home"), keep=keep)
    channels = sites.select("site_id", "channel")
    return rows.where(is_titled(F.col("title"))).join(channels, "site_id")


def ingest_site_headlines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Home pages -> titled headline records with their JSON value, published per channel."""
    rows = _home_headlines(spark, data_dir, ["page_id", "site_id"]).withColumn("value", encode_headline())
    out = rows.select("page_id", "pos", "channel", "title", "link", "value")
    target = target or work_dir(spark, "ingest")
    out.write.mode("overwrite").partitionBy("channel").parquet(target)
    return spark.read.schema(out.schema).parquet(target).select("page_id", "pos", "channel", "title", "link", "value")


def extraction_yield_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home page: containers found, titled headlines, titled with a link."""
    pages, rules, sites = _tables(spark, data_dir)
    home = X.pages_of_layout(pages, rules, sites, None, "home")
    extracted = X.extract_headlines(home)
    return X.containers_per_page(home, extracted).select("page_id", "site_id", "containers", "titled", "linked")


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day: fetches, successful ones (200 with html), failures, success share."""
    pages, _, _ = _tables(spark, data_dir)
    ok = (F.col("status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    return (pages.groupBy("site_id", F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_if(ok).alias("ok"))
            .withColumn("failed", F.col("fetches") - F.col("ok"))
            .withColumn("ok_share", F.col("ok") / F.col("fetches")))


def layout_breakage_by_site_day(spark: SparkSession, data_dir: str, ratio: float = 0.5) -> DataFrame:
    """Per site and UTC day: home pages fetched, and pages whose container count
    fell below ``ratio`` times the site's median, a sign that the markup changed
    and extraction silently stopped finding headlines."""
    pages, rules, sites = _tables(spark, data_dir)
    home = X.pages_of_layout(pages, rules, sites, None, "home")
    per_page = X.containers_per_page(home, X.extract_headlines(home)).join(
        home.select("page_id", "fetched_at"), "page_id")
    usual = per_page.groupBy("site_id").agg(
        F.percentile_approx("containers", 0.5, 10_000).alias("median_containers"))
    flagged = per_page.join(usual, "site_id").withColumn(
        "broken", F.col("containers") < F.lit(ratio) * F.col("median_containers"))
    return (flagged.groupBy("site_id", F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if("broken").alias("broken_pages"),
                 F.first("median_containers").alias("median_containers")))
