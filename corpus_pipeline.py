"""From raw documents to the token files of a training mix.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
gets what the step before it kept, written as Parquet and read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khabar.llm.contamination import contamination_report
from khabar.llm.near_duplicates import near_duplicate_groups
from khabar.llm.source_mix import mix_sources
from khabar.llm.tables import without
from khabar.llm.token_files import read_token_files, write_token_files
from khabar.llm.toxicity import toxicity_scores
from khabar.session import work_dir
from khabar.sinks.files import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return without(docs, scores.where("predicted = 1").select("doc_id"), "doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return without(docs, groups.where("doc_id != component_id").select("doc_id"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without much text of the benchmark."""
    report = contamination_report(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, written(report.where("contaminated").select("doc_id"), "contaminated"), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them.

    Rows with one doc_id, or without any, are each taken as often as the one of them that the mix takes most.
    """
    copies = (mix_sources(docs, weights=[5, 2, 1]).where("copies > 0")
              .groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("taken_id"))).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    files = work_dir(spark, "token-files")
    write_token_files(docs, files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, files)


def in_small_batches(stage: Callable) -> Callable:
    """The stage with fewer texts sent to Python at once, as an executor holds each batch several times over."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, folder)

    return run_stage


STAGES = [
    ("drop toxic documents", in_small_batches(drop_toxic)),
    ("drop near duplicates", in_small_batches(drop_near_duplicates)),
    ("drop contaminated documents", in_small_batches(drop_contaminated)),
    ("mix sources", in_small_batches(mix)),
    ("write token files", in_small_batches(tokenize)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
