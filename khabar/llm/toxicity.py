"""Toxicity of texts from two language models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models of words given the word before.  A pair of words
counts by the documents of the class that hold it.  An absolute discount goes
off each class's count, and the rest comes from the single words: a pair too
rare to tell the classes apart, or as toxic as its words are anyway, is left
to them.

A single word counts by the number of different words it follows in documents
of the class, not by how often it occurs, so copies and repetitions of one
text add nothing.  What is discounted there comes from counts that both
classes share, which are alike in both and say nothing.  A text's score
compares its two log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.llm.tables import narrowed
from khabar.llm.words import letters_and_digits, mix, slices, word_hashes
from khabar.sinks.files import written

#: The discount in standard deviations of a count that does not depend on the class.
DISCOUNT = 4.0

#: Groups that the pairs of one word are dealt into, so that no task gets all pairs of a very common word.
SHARES = 8

#: Pairs of words that a task counts together before it passes them on, some 64 MB.
PAIRS_TOGETHER = 1 << 21


def words_before(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word before each word of the same text, 0 for the first."""
    before = np.roll(words, 1)
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return before


def pair_hashes(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for each word and the word before it."""
    return words ^ mix(before)


def added_up(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Words, the words before them and two counts, each pair once, in order of word and share."""
    word, before, toxic, ordinary = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((before, before % SHARES, word))
    word, before = word[order], before[order]
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (before[1:] != before[:-1])))
    return [word[first], before[first], np.add.reduceat(toxic[order], first), np.add.reduceat(ordinary[order], first)]


def contexts(labelled: DataFrame) -> DataFrame:
    """Counts of words and pairs in documents of each class.

    Rows without ``before``: in toxic and ordinary the number of different
    words before ``word``, in toxic_pairs and ordinary_pairs the sum of the
    counts of its pairs.  Rows with ``before``: the number of documents that
    hold the pair, for pairs that may be frequent enough to matter.
    """
    schema = pa.schema([("word", pa.int64()), ("before", pa.int64()), ("toxic", pa.int64()), ("ordinary", pa.int64())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_word = letters_and_digits()
        kept, n_kept = [], 0
        for part in (x for batch in batches for x in slices(batch, "text")):
            words, bounds = word_hashes(part.column("text"), is_word)
            before = words_before(words, bounds)
            document = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
            pair = pair_hashes(words, before)
            _, once = np.unique(pair ^ mix(document + np.uint64(1)), return_index=True)
            _, first, which = np.unique(pair[once], return_index=True, return_inverse=True)
            n = np.bincount(which, minlength=len(first))
            toxic = np.bincount(which, part.column("toxic").to_numpy()[document[once].astype(np.int64)], len(first)).astype(np.int64)
            kept.append((words[once][first].view(np.int64), before[once][first].view(np.int64), toxic, n - toxic))
            n_kept += len(first)
            if n_kept >= PAIRS_TOGETHER:
                yield pa.RecordBatch.from_arrays(added_up(kept), schema=schema)
                kept, n_kept = [], 0
        if n_kept:
            yield pa.RecordBatch.from_arrays(added_up(kept), schema=schema)

    # Pairs of one word that are sent one behind the other take less room, and few tasks then count the words before it.
    share = F.pmod("before", F.lit(SHARES))
    counted = (labelled.select("text", "toxic").mapInArrow(pairs, "word long, before long, toxic long, ordinary long")
               .repartition("word", share).groupBy("word", share.alias("share"), "before")
               .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).drop("share"))
    words = (counted.groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("t"), F.count_if(F.col("ordinary") > 0).alias("o"),
                                         F.sum("toxic").alias("toxic_pairs"), F.sum("ordinary").alias("ordinary_pairs"))
             .select("word", F.lit(None).cast("long").alias("before"), F.col("t").alias("toxic"), F.col("o").alias("ordinary"),
                     "toxic_pairs", "ordinary_pairs"))
    # A count never differs from what is expected by more than itself, and the discount is DISCOUNT at least.
    frequent = counted.where(F.col("toxic") + F.col("ordinary") > DISCOUNT)
    return words.unionByName(frequent, allowMissingColumns=True)


def word_ratios(counts: DataFrame) -> DataFrame:
    """word, ratio: log P(word | toxic) - log P(word | ordinary), for words whose discounted counts differ."""
    totals = counts.agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o")).first()
    toxic, ordinary = totals.t or 0, totals.o or 0
    if not toxic or not ordinary:
        return counts.select("word", F.lit(0.0).alias("ratio")).limit(0)
    shared = (F.col("toxic") + F.col("ordinary")) * (toxic / (toxic + ordinary))
    beyond = F.col("toxic") - shared
    discount = DISCOUNT * F.sqrt(shared + 1)
    kept = F.signum(beyond) * F.greatest(F.lit(0.0), F.abs(beyond) - discount)
    of_toxic = (shared + kept) / toxic
    of_ordinary = F.greatest(F.col("toxic") + F.col("ordinary") - shared - kept, F.lit(0.5)) / ordinary
    return counts.where(kept != 0).select("word", F.log(of_toxic / of_ordinary).alias("ratio"))


def pair_ratios(counts: DataFrame, words: DataFrame) -> DataFrame:
    """word, before, ratio: by how much log P(word | before, toxic) - log P(word | before, ordinary) differs from the word's own ratio.

    ``words`` holds the ratios of single words.  Only pairs whose discounted counts differ from what their words let expect are returned.
    """
    totals = counts.agg(F.sum("toxic_pairs").alias("t"), F.sum("ordinary_pairs").alias("o")).first()
    if not totals.t or not totals.o:
        return counts.select("word", "before", F.lit(0.0).alias("ratio")).limit(0)
    own, other = words.withColumnRenamed("ratio", "own"), words.select(F.col("word").alias("before"), F.col("ratio").alias("other"))
    pairs = counts.where("before is not null").join(own, "word", "left").join(other, "before", "left")
    by_words = F.coalesce("own", F.lit(0.0)) + F.coalesce("other", F.lit(0.0))
    n = F.col("toxic") + F.col("ordinary")
    expected = n / (1 + F.exp(-by_words) * (totals.o / totals.t))
    beyond = F.col("toxic") - expected
    kept = F.signum(beyond) * F.greatest(F.lit(0.0), F.abs(beyond) - DISCOUNT * F.sqrt(expected + 1))
    of_toxic = F.greatest(expected + kept, F.lit(0.5)) / totals.t
    of_ordinary = F.greatest(n - expected - kept, F.lit(0.5)) / totals.o
    return pairs.where(kept != 0).select("word", "before", (F.log(of_toxic / of_ordinary) - by_words).alias("ratio"))


class Ratios(NamedTuple):
    """Ratios by whole hash, in order of the hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def by(cls, hashes: np.ndarray, values: np.ndarray) -> Ratios:
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float64))

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The ratio of each hash, 0 for those without one."""
        if not len(self.hashes):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, self.values[at], 0.0)


def log_ratios(documents: DataFrame, words_of: Ratios, pairs_of: Ratios, key: str, text: str) -> DataFrame:
    """``key`` and x, the difference of log-likelihoods per word on an inverse hyperbolic sine scale."""
    sent = documents.sparkSession.sparkContext.broadcast((words_of, pairs_of))
    schema = pa.schema([("key", pa.int64()), ("x", pa.float64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_word = letters_and_digits()
        of_words, of_pairs = sent.value
        for part in (x for batch in batches for x in slices(batch, "text")):
            words, bounds = word_hashes(part.column("text"), is_word)
            each = of_words.of(words) + of_pairs.of(pair_hashes(words, words_before(words, bounds)))
            total = np.append(0.0, np.cumsum(each))
            mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.arcsinh(np.round(mean, 9) * 1e4))], schema=schema)

    return (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(add_up, "key long, x double").withColumnRenamed("key", key))


def fit_cut(scored: DataFrame) -> tuple[float, float]:
    """The x that splits toxic from ordinary documents with the fewest errors, and the scale around it."""
    rows = (scored.groupBy(F.round(F.col("x") * 20).cast("int").alias("bin"))  # a few hundred bins at most
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("bin").collect())
    toxic, n = np.array([r.toxic for r in rows], float), np.array([r.n for r in rows], float)
    if not toxic.sum() or toxic.sum() == n.sum():
        return 1.0, 1.0
    bins = np.array([r.bin for r in rows]) / 20
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum((n - toxic)[::-1])[::-1], 0)
    best = int(np.argmin(errors))
    edges = np.concatenate([[bins[0] - 1], (bins[1:] + bins[:-1]) / 2, [bins[-1] + 1]])
    above = float((bins * toxic)[best:].sum() / max(1.0, toxic[best:].sum()))
    return float(edges[best]), max(0.1, (above - edges[best]) / 3)


def toxicity_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """``key``, score (0 to 1, from 0.5 on rather toxic) and predicted (0 or 1) of every document.

    Only ``text`` is looked at.  ``labels`` holds ``key`` and 0 or 1; other
    and null labels are left out, as are labelled keys without a document.
    Null and empty texts say nothing for either class and score as such,
    below 0.5.  Rows with one key are documents of their own, and one with
    several labels counts once for each.  If the labels lack one of the
    classes, no document scores 0.5 or more.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counts = written(contexts(narrowed(rows.where("text is not null"), marked, "key").join(marked, "key")), "word-contexts")
    single = word_ratios(counts.where("before is null"))
    # Only words and pairs that clearly tell the classes apart have a ratio.
    found, pairs = single.toPandas(), pair_ratios(counts, single).toPandas()
    unsigned = lambda column: column.to_numpy(np.int64).view(np.uint64)
    words_of = Ratios.by(unsigned(found["word"]), found["ratio"].to_numpy())
    pairs_of = Ratios.by(pair_hashes(unsigned(pairs["word"]), unsigned(pairs["before"])), pairs["ratio"].to_numpy())
    scored = written(log_ratios(rows, words_of, pairs_of, "key", "text"), "log-ratios")
    cut, width = fit_cut(scored.join(marked, "key"))
    score = F.lit(1.0) / (1 + F.exp((cut - F.col("x")) / width))
    return scored.select(F.col("key").alias(key), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def held_out(key: str = "doc_id"):
    """A fifth of the documents, by the CRC-32 of their key, from which no label is learnt."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def held_out_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    scores = toxicity_scores(documents, labels.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
