"""Explicit schemas and readers for the stored tables of the workload.

Every reader names its schema, so a scan never infers types and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                       T.TimestampType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "news_sites": _schema(("site_id", L), ("site_code", S), ("site_name", S), ("channel", S),
                          ("home_url", S), ("layout", S), ("lang", S)),
    "page_rules": _schema(("rule_id", L), ("site_id", L), ("page_kind", S), ("container", S),
                          ("title_selector", S), ("title_source", S), ("strip_title", B),
                          ("link_selector", S), ("default_title", S)),
    "categories": _schema(("category_id", L), ("site_id", L), ("topic", S), ("category_url", S),
                          ("row_cap", I)),
    "stop_words": _schema(("word", S), ("kind", S)),
    "web_pages": _schema(("page_id", L), ("site_id", L), ("category_id", L), ("url", S),
                         ("status", I), ("fetched_at", TS), ("content_type", S), ("html", S)),
    "headline_messages": _schema(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
                                 ("timestampType", I), ("key", BIN), ("value", BIN)),
    "topic_corpus": _schema(("row_id", L), ("crawl_id", L), ("category_id", L), ("load_no", I),
                            ("pos", I), ("title", S), ("topic", S), ("crawled_at", TS)),
    "feed_documents": _schema(("doc_id", L), ("requested_code", L), ("fetched_at", TS),
                              ("http_status", I), ("body", S)),
}


def table_path(data_dir: str, name: str) -> str:
    """Where a stored table lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a folder, or over a single stored file.

    A file stream source watches a folder; a lone file is watched through its
    parent folder with a file-name filter, so the same job runs on a table
    written as one file or as a growing folder of parts.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.load(path)
    parent, _, base = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", base).load(parent or "/")


def stream_table(spark: SparkSession, data_dir: str, name: str, **kwargs) -> DataFrame:
    """Streaming scan of one stored table with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name], **kwargs)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
