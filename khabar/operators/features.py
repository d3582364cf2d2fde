"""Text features: tokens, stop-word removal, hashed term counts and IDF.

The tokenizer, stop-word remover and hasher are Spark ML's own
transformers, so the rows produced here are exactly the model's inputs.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 262_144


def tokenizer(input_col: str = "title", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split on each single white-space character."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(words: list, input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """Remove listed words ignoring case; order, repeats and empty tokens kept."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=list(words),
                            caseSensitive=False, locale="en_US")


def hasher(input_col: str = "filtered", output_col: str = "raw_features",
           num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw term counts per MurmurHash3 bucket (seed 42, UTF-8 bytes)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features, binary=False)


def stop_words_from(table: DataFrame, column: str = "word") -> list:
    """Distinct stop words of a small reference table, as a model parameter."""
    return sorted(r[0] for r in table.where(F.col(column).isNotNull()).select(column).distinct().collect())


def tokenize(df: DataFrame, input_col: str = "title") -> DataFrame:
    """Tokens of every row with a non-null text (the tokenizer rejects nulls)."""
    return tokenizer(input_col).transform(df.where(F.col(input_col).isNotNull()))


def remove_stop_words(df: DataFrame, words: list) -> DataFrame:
    """Add ``filtered``: ``tokens`` without the listed words (case ignored)."""
    return stop_word_remover(words).transform(df)


def sparse_entries(vector_col: str):
    """A Spark ML sparse vector as a struct with ``indices`` and ``values``."""
    return F.unwrap_udt(F.col(vector_col))


def hash_term_counts(df: DataFrame, key: str = "row_id", input_col: str = "filtered",
                     num_features: int = NUM_FEATURES, keep: tuple = ()) -> DataFrame:
    """One row per (key, bucket) with the raw count ``tf`` of the row's terms there.

    Columns named in ``keep`` (such as the split side) are carried along, so
    later steps can filter on them without joining back.
    """
    hashed = hasher(input_col, "_tf", num_features).transform(df.select(key, *keep, input_col))
    entries = hashed.select(key, *keep, sparse_entries("_tf").alias("_v"))
    pairs = F.explode(F.arrays_zip(F.col("_v.indices").alias("bucket"), F.col("_v.values").alias("tf")))
    return (entries.select(key, *keep, pairs.alias("_e"))
            .select(key, *keep, F.col("_e.bucket").alias("bucket"), F.col("_e.tf").alias("tf")))


def term_buckets(terms: DataFrame, term_col: str = "term", num_features: int = NUM_FEATURES) -> DataFrame:
    """The hash bucket of each term, computed by the same hasher as the model."""
    one = terms.withColumn("_one", F.array(F.col(term_col)))
    hashed = hasher("_one", "_tf", num_features).transform(one)
    return hashed.withColumn("bucket", sparse_entries("_tf").getField("indices")[0]).drop("_one", "_tf")


def idf_weights(fit_counts: DataFrame, n_docs) -> DataFrame:
    """IDF per bucket from the counts of the fitting rows: ln((N + 1) / (df + 1)).

    ``n_docs`` (N, a number or a scalar column) is the number of fitting rows.
    Returns ``(bucket, df, idf)`` for buckets seen in them; a bucket never seen
    gets ``ln(N + 1)``.  The table has at most ``numFeatures`` rows, which
    bounds it for broadcasting.
    """
    n = F.lit(n_docs) if isinstance(n_docs, (int, float)) else n_docs
    return (fit_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((n + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))))


def tfidf(counts: DataFrame, idf: DataFrame, n_docs) -> DataFrame:
    """Add ``idf`` and ``weight`` = tf * idf to per-bucket counts.

    The IDF table has at most ``numFeatures`` rows (a few MB), a proven bound
    that makes it safe to broadcast however large the corpus grows.
    """
    return (counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
            .withColumn("idf", F.coalesce(F.col("idf"), F.log(_as_column(n_docs) + F.lit(1.0))))
            .withColumn("weight", F.col("tf") * F.col("idf")))


def _as_column(value):
    return F.lit(value) if isinstance(value, (int, float)) else value
