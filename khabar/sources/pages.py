"""Page snapshots stored as raw files (one HTTP response body per file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _pages(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.col("path").alias("url"),
        F.lit(200).alias("status"),
        F.col("modificationTime").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )


def read_page_files(spark: SparkSession, path: str, glob: str = "*.html") -> DataFrame:
    """Stored response bodies as page rows: ``page_id, url, status, fetched_at, html``.

    Only successful responses are stored as files, so ``status`` is 200; the
    id is a hash of the file path, stable across runs.  Invalid UTF-8 bytes
    become U+FFFD.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return _pages(files)


def stream_page_files(spark: SparkSession, path: str, glob: str = "*.html",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a file stream: each run picks up only files not seen before."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _pages(reader.load(path))
