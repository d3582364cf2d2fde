"""Documents drawn so that together they resemble a target collection.

Importance resampling over hashed features (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).  Features are runs of words
of ASCII-lowered text, which the tokenizers library splits by a regular
expression alone; the offsets of a run's first and last word cut it out of the
text.  Features fall into buckets by their CRC-32.  A bucket's gain compares
how frequent it is in the target and in the documents, and a document weighs
what its features gain.  Gumbel noise from a hash of the key turns taking the
highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from khabar.llm.texts import lowered, stretches
from khabar.operators.ordering import global_row_number
from khabar.sinks.files import written

#: Words are made of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Features whose buckets a task keeps at hand.
FEATURES_KEPT = 500_000


class Buckets(dict):
    """The bucket of each feature, worked out at its first use."""

    def __init__(self, n: int) -> None:
        super().__init__()
        self.n = n

    def __missing__(self, feature: str) -> int:
        self[feature] = found = crc32(feature.encode()) % self.n
        return found


def feature_buckets(documents: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """key, n_words and features, the bucket of each as a 32-bit integer, of the columns key and text."""
    schema = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("features", pa.binary())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        known = Buckets(buckets)

        def of_text(text: bytes) -> tuple[int, bytes]:
            n_words, found, before = 0, [], ""
            for part in stretches(text):
                part = part.decode("utf-8", "replace")
                if most_words > 1:  # then one space stands between two words, as in a feature
                    part = before + GAP.sub(" ", part)
                words = split.pre_tokenize_str(part)
                carried = len(before.split())
                n_words += len(words) - carried
                if most_words == 1:
                    found += map(known.__getitem__, [word for word, _ in words])
                for n in range(1, most_words + 1) if most_words > 1 else ():
                    new = max(0, carried - n + 1)
                    found += [known[part[first[0]:last[1]]] for (_, first), (_, last) in zip(words[new:], words[new + n - 1:], strict=False)]
                if most_words > 1:
                    before = " ".join(word for word, _ in words[-(most_words - 1):])
                if len(known) > FEATURES_KEPT:
                    known.clear()
            return n_words, np.array(found, np.int32).tobytes()

        for batch in batches:
            n_words, features = zip(*map(of_text, lowered(batch.column("text"))), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n_words, pa.int64()), pa.array(features, pa.binary())], schema=schema)

    return documents.mapInArrow(look_up, "key long, n_words long, features binary")


def histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""
    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column("features"):
                total += np.bincount(np.frombuffer(features.as_buffer(), np.int32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], schema=schema)

    total = np.zeros(buckets, np.int64)
    for row in featured.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n  # a row per bucket at most
    return total


def gains(of_documents: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """What one feature in each bucket adds to a weight: a thousand times the log-ratio of smoothed shares, rounded down."""
    n, all_documents, all_target = len(of_target), int(of_documents.sum()), int(of_target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(of_documents.tolist(), of_target.tolist(), strict=True)], np.int64)


def weights(featured: DataFrame, gained: np.ndarray) -> DataFrame:
    """key, n_words, n_features and weight of every document."""
    sent = featured.sparkSession.sparkContext.broadcast(gained)
    schema = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column("features")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_words"), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([int(sent.value[x].sum()) for x in found], pa.int64())], schema=schema)

    return featured.mapInArrow(add_up, "key long, n_words long, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """A thousandfold Gumbel variate, rounded down, that depends on seed and key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample_to_target(documents: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text",
                       most_words: int = 1, least_words: int = 20, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """One row per document: ``key``, n_features, weight, score and rank, which is null unless the document is drawn.

    Features are all runs of 1 to ``most_words`` words.  ``percent`` of the
    documents with at least ``least_words`` words are drawn, those with the
    highest scores, ties to smaller keys.  Null and empty texts have no
    features and weigh nothing, here and in ``target``, of which only ``text``
    is read.  Rows with one key are documents of their own with the same
    noise; those without a key share theirs.  An empty target makes no bucket
    more wanted than its share in the documents tells.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    wanted = target.select(F.lit(0).cast("long").alias("key"), F.col(text).alias("text"))
    featured = written(feature_buckets(rows, most_words, buckets), "feature-buckets")
    gained = gains(histogram(featured, buckets), histogram(feature_buckets(wanted, most_words, buckets), buckets))
    scored = written(weights(featured, gained).withColumn("score", F.col("weight") + noise(F.col("key"), seed)), "resampling-scores")
    enough = F.col("n_words") >= least_words
    most = scored.where(enough).count() * percent // 100
    ranked = global_row_number(scored.where(enough).withColumn("below", -F.col("score")), ["below", "key", "n_features", "weight"], "place")
    return (ranked.withColumn("rank", F.when(F.col("place") <= most, F.col("place")))
            .unionByName(scored.where(~enough), allowMissingColumns=True)
            .select(F.col("key").alias(key), "n_features", "weight", "score", "rank"))
