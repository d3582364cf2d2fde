"""Upkeep of curated stores: merging small files, and new topics for stored headlines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khabar.operators import classifier as K
from khabar.sinks.file_store import FileStore
from khabar.sinks.files import written

#: Bytes of stored rows for which a partition may have one file.
FILE_BYTES = 128 * 1024 * 1024


def _with(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Join on ``keys``, where null equals null; the other columns of ``right`` are added."""
    right = right.withColumnsRenamed({x: f"_{x}" for x in keys})
    same = reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in keys])
    return left.join(right, same, how).drop(*[f"_{x}" for x in keys])


def compact_store(spark: SparkSession, store: FileStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition into one, or into one per started ``file_bytes``.

    Partitions that have no more files than that, or that were merged before
    and got none since, are not touched.  Returns for each partition its rows
    and the files that a reader opened before and opens after.
    """
    keys = store.partition_by
    files = written(store.read_with_files(spark).groupBy(*keys, "file", "file_bytes").agg(F.count("*").alias("rows")), "store-files")
    partitions = files.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files_before"),
        F.ceil(F.sum("file_bytes") / file_bytes).alias("wanted"), F.every(F.col("file").contains("/run=merged-")).alias("merged"))
    small = partitions.where(~F.col("merged") & (F.col("files_before") > F.col("wanted"))).select(*keys, "wanted")
    chosen = [x.file for x in _with(files, small, keys, "left_semi").select("file").collect()]
    if not chosen:
        return partitions.select(*keys, "rows", "files_before", F.col("files_before").alias("files_after"))

    def merged(rows: DataFrame) -> DataFrame:
        share = F.pmod(F.xxhash64(*[x for x in store.schema.names if x not in keys]), F.col("wanted"))
        return _with(rows, small, keys, "inner").repartition(*keys, share).drop("wanted")

    after = store.replace(spark, merged, "merged", chosen).groupBy(*keys).agg(
        F.count_distinct("_metadata.file_path").alias("files_after"))
    return _with(partitions, after, keys, "left").select(
        *keys, "rows", "files_before", F.coalesce("files_after", "files_before").alias("files_after"))


def refresh_topics(spark: SparkSession, store: FileStore, model: str) -> DataFrame:
    """Give every headline in ``store`` the topic that the model saved at ``model`` predicts.

    The store has the columns source, title, topic_id and topic, and every row
    a title.  Readers find the old topics until all rows have new ones.
    Returns how many headlines of each source went from which topic to which.
    """
    loaded = K.load(model)

    def reclassified(rows: DataFrame) -> DataFrame:
        scored = K.score(loaded, rows, keep_topic_as="old_topic").withColumnRenamed("predicted", "topic")
        return scored.select(*store.schema.names, "old_topic")

    return (store.replace(spark, reclassified, "classified")
            .groupBy("source", "old_topic", F.col("topic").alias("new_topic")).agg(F.count("*").alias("n")))
