"""Jobs over the stored broker log (``headline_messages``) in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khabar.operators import approx as A
from khabar.operators import messages as M
from khabar.operators import reports as R
from khabar.operators import stories as St
from khabar.session import ensure_timezone, work_dir
from khabar.sinks.broker import publish_to_files
from khabar.sinks.files import export_csv, read_csv
from khabar.sources.tables import read_table
from pyspark.sql import types as T


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker rows as ``source, partition, offset, ts, value``, copies included."""
    ensure_timezone(spark)
    return M.as_records(read_table(spark, data_dir, "headline_messages"))


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker rows, one per distinct (source, partition, offset)."""
    return M.distinct_records(records(spark, data_dir))


def titled_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded titled records, one per distinct (source, partition, offset)."""
    return M.keep_titled(M.decode_messages(distinct_records(spark, data_dir)))


def decode_headline_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker row decoded into title, link and a corrupt flag."""
    return M.decode_messages(records(spark, data_dir)).select(
        "source", "partition", "offset", "title", "link", "corrupt")


def keep_titled_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows with a non-empty title, copies kept."""
    return M.keep_titled(M.decode_messages(records(spark, data_dir))).select(
        "source", "partition", "offset", "title", "link")


def assign_headline_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A replay-stable UUID per record key."""
    return M.assign_ids(distinct_records(spark, data_dir)).select("source", "partition", "offset", "uuid")


def replay_dedupe_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record key with the number of copies delivered."""
    return M.replay_copies(records(spark, data_dir)).select(
        "source", "partition", "offset", "ts", "value", "copies")


def quarantine_bad_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records that give no titled headline, written aside with raw value and reason."""
    _, bad = M.split_quarantine(distinct_records(spark, data_dir))
    target = target or work_dir(spark, "quarantine")
    bad.write.mode("overwrite").partitionBy("reason").parquet(target)
    return spark.read.schema(bad.schema).parquet(target).select("source", "partition", "offset", "reason")


def publish_headline_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Titled headlines encoded as canonical JSON values, written per channel."""
    published = M.publish_frame(titled_headlines(spark, data_dir)).select(
        "source", "partition", "offset", "topic", "value")
    target = target or work_dir(spark, "published")
    publish_to_files(published, target, mode="overwrite")
    return spark.read.schema(published.schema).parquet(target).select("source", "partition", "offset", "topic", "value")


CSV_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
])


def export_headlines_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Decoded records exported to CSV and read back unchanged."""
    rows = M.decode_messages(distinct_records(spark, data_dir)).select(*CSV_SCHEMA.fieldNames())
    target = target or work_dir(spark, "headlines_csv")
    export_csv(rows, target)
    return read_csv(spark, target, CSV_SCHEMA)


def query_registered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline activity per site and UTC day, answered in SQL over named views."""
    from khabar.plans.views import query_views

    views = {"headlines": titled_headlines(spark, data_dir), "news_sites": read_table(spark, data_dir, "news_sites")}
    return query_views(spark, views, """
        SELECT s.site_code, to_date(h.ts) AS day,
               count(*) AS records, count(DISTINCT h.title) AS titles
        FROM headlines h JOIN news_sites s ON s.channel = h.source
        GROUP BY s.site_code, to_date(h.ts)
    """)


def approx_distinct_titles_per_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per site and UTC day from HLL sketches."""
    t = titled_headlines(spark, data_dir).withColumn("day", F.to_date("ts"))
    return A.approx_distinct_per_group(t, ["source", "day"], "title", "approx_titles")


def approx_title_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of title length (code points) per site."""
    t = titled_headlines(spark, data_dir).withColumn("_len", F.length("title"))
    return A.length_quantiles(t, ["source"], "_len")


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent words across all titled headlines."""
    return A.frequent_words(titled_headlines(spark, data_dir), k)


def cross_site_shared_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines (stripped) published by more than one site."""
    return R.cross_source_titles(titled_headlines(spark, data_dir))


def top_headlines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most republished titles with their share of all titled records."""
    return R.top_titles(titled_headlines(spark, data_dir), k).select(
        "title", "records", "share", F.col("rank").cast("int"))


def stream_late_records_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records computed over the whole stored log (batch backfill)."""
    return M.late_records(distinct_records(spark, data_dir)).select(
        "source", "partition", "offset", "ts", "lag_seconds")


def site_daily_headline_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day: titled records, distinct titles, new titles and republished ones."""
    return R.headline_churn(titled_headlines(spark, data_dir)).select(
        "source", "day", "records", "titles", "new_titles", "repeat_titles")


def front_page_story_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each headline stayed on a site's home page, and whether it came back: one row per run of sightings."""
    return St.story_runs(titled_headlines(spark, data_dir))


def emerging_words_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words whose share of a day's headlines rose most against the week before."""
    return R.emerging_words(titled_headlines(spark, data_dir), read_table(spark, data_dir, "stop_words"), k)


def article_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each article's title, and when it applied."""
    return St.title_history(titled_headlines(spark, data_dir), read_table(spark, data_dir, "news_sites"))
