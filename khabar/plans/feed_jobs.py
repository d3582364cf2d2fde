"""Jobs over raw price-feed responses (``feed_documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khabar.operators import feeds as Fd
from khabar.session import ensure_timezone, work_dir
from khabar.sinks.files import export_csv, export_parquet, read_csv
from khabar.sources.tables import read_table

FLAT_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType())] +
                           [T.StructField(c, T.StringType()) for c in Fd.FLAT_COLUMNS[1:]])


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_timezone(spark)
    return read_table(spark, data_dir, "feed_documents")


def validate_feed_documents(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per response: parses as an object, carries meta, data points, bad values, ok.

    Responses that are not ok are written, raw body kept, to a quarantine folder.
    """
    checked = Fd.validate_documents(_docs(spark, data_dir))
    quarantine = quarantine or work_dir(spark, "feed_quarantine")
    checked.where(~F.col("ok")).write.mode("overwrite").parquet(quarantine)
    return checked.select("doc_id", "http_status", "is_object", "has_meta", "n_points", "bad_values", "ok")


def flatten_feed_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per data point with its document's meta fields, exported as CSV."""
    flat = Fd.flatten_documents(_docs(spark, data_dir)).select(*Fd.FLAT_COLUMNS)
    target = target or work_dir(spark, "feed_csv")
    export_csv(flat, target)
    return read_csv(spark, target, FLAT_SCHEMA)


def export_feed_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The flattened feed written as Parquet (overwrite) and read back."""
    flat = Fd.flatten_documents(_docs(spark, data_dir)).select(*Fd.FLAT_COLUMNS)
    target = target or work_dir(spark, "feed_parquet")
    export_parquet(flat, target)
    return spark.read.schema(FLAT_SCHEMA).parquet(target)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fd.valid_points(Fd.flatten_documents(_docs(spark, data_dir), keep=("fetched_at",)))


def feed_latest_value_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid value per instrument code, with its day and name."""
    return Fd.latest_per_code(_points(spark, data_dir))


def feed_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each instrument over the days its documents report."""
    return Fd.daily_change(_points(spark, data_dir))


def feed_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument: latest value, returns over 30 and 90 days, and deepest fall from a peak."""
    return Fd.performance(_points(spark, data_dir))


def feed_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument: day span, days with a value, documents, and bad points."""
    return Fd.series_coverage(Fd.flatten_documents(_docs(spark, data_dir)))


def feed_instrument_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument code: descriptive fields from its last-fetched document, and documents seen."""
    return Fd.instrument_dimension(_docs(spark, data_dir))
