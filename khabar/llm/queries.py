"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khabar.llm.contamination import contamination_report
from khabar.llm.fingerprints import fingerprint_groups
from khabar.llm.near_duplicates import near_duplicate_groups
from khabar.llm.neighbours import nearest_neighbours
from khabar.llm.repeated_bytes import remove_repeated_bytes
from khabar.llm.repeated_lines import drop_repeated_lines
from khabar.llm.resampling import resample_to_target
from khabar.llm.source_mix import mix_sources
from khabar.llm.surrogates import replace_personal_data
from khabar.llm.token_files import read_token_files, write_token_files
from khabar.llm.toxicity import held_out_scores
from khabar.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document: five-word shingles, four fifths in common."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words or more in every document."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix whose sources weigh 5, 2 and 1 in turn."""
    return mix_sources(table(spark, folder, "documents"), weights=[5, 2, 1])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    return held_out_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, those dropped because others repeat them, and the digest of what stays."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report every document from the files."""
    files = work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, files)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per document, those removed because they stand earlier, and the digest of what stays."""
    return remove_repeated_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced; the secret comes from the setting ``khabar.surrogate.secret``."""
    secret = spark.conf.get("khabar.surrogate.secret", "not secret")
    return replace_personal_data(table(spark, folder, "documents"), secret)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like those of the benchmark."""
    return resample_to_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_with_like_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those that differ in two bits or fewer."""
    return fingerprint_groups(table(spark, folder, "documents"))
