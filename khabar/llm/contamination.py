"""Benchmark passages inside training documents, found by winnowed fingerprints.

A passage counts when it repeats ``span`` consecutive words of a benchmark
item, or a whole item that is shorter.  Of every document and item only the
smallest hash of each ``window`` neighbouring runs of ``gram`` words is kept
as a fingerprint.  With window + gram - 1 = span, two texts that share
``span`` words share a fingerprint inside them, so looking up fingerprints
and then extending each hit to the runs of ``span`` words around it finds
every shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khabar.llm.words import letters_and_digits, run_hashes, slices, word_hashes

#: Benchmark text looked up at once.  A larger benchmark is taken in several blocks.
BLOCK_BYTES = 16 << 20

FOUND = "key long, digest long, n_words long, hits array<struct<first: int, last: int>>, items array<string>"


class Index(NamedTuple):
    """One block of the benchmark: fingerprints, and runs of words with the items that hold them."""

    span: int
    gram: int
    fingerprints: np.ndarray
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # length -> sorted hashes, item bounds, item numbers
    items: list[str | None]


def fingerprint_spots(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each window of neighbouring hashes (the first, if several)."""
    n = len(grams) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, at = grams[:n].copy(), np.arange(n)
    for k in range(1, window):
        lower = grams[k:k + n] < least
        least[lower] = grams[k:k + n][lower]
        at[lower] = np.flatnonzero(lower) + k
    return np.unique(at)


def build_index(ids: list, texts: list, span: int, gram: int) -> Index:
    words, bounds = word_hashes(pa.array(texts, pa.string()), letters_and_digits())
    fingerprints, found = [], {}
    for number in range(len(ids)):
        own = words[bounds[number]:bounds[number + 1]]
        length = min(span, len(own))
        if not length:
            continue
        hashes = np.unique(run_hashes(own, length))
        found.setdefault(length, []).append((hashes, np.full(len(hashes), number)))
        if length == span:
            grams = run_hashes(own, gram)
            fingerprints.append(grams[fingerprint_spots(grams, span - gram + 1)])
    runs = {}
    for length, parts in found.items():
        hashes, numbers = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        runs[length] = distinct, np.append(first, len(hashes)), numbers[order]
    return Index(span, gram, np.unique(np.concatenate(fingerprints)) if fingerprints else np.zeros(0, np.uint64),
                 runs, [None if x is None else str(x) for x in ids])


def places(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value among the sorted ones, -1 where it is missing."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, at, -1)


def occurrences(words: np.ndarray, bounds: np.ndarray, index: Index) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run length: word positions where a benchmark run starts, and the run's number."""
    for length, (hashes, _, _) in index.runs.items():
        if length == index.span:
            grams = run_hashes(words, index.gram)
            window = index.span - index.gram + 1
            spots = fingerprint_spots(grams, window)
            spots = spots[places(index.fingerprints, grams[spots]) >= 0]
            starts = np.unique((spots[:, None] - np.arange(window)).ravel())
            starts = starts[(starts >= 0) & (starts + length <= len(words))]
        else:
            starts = np.arange(max(0, len(words) - length + 1))
        ends = bounds[np.searchsorted(bounds, starts, side="right")] if len(starts) else starts
        starts = starts[starts + length <= ends]  # within one text
        if not len(starts):
            continue
        at = places(hashes, run_hashes(words, length, starts))
        yield length, starts[at >= 0], at[at >= 0]


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Overlapping or touching runs joined into spans."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(starts[new], ends[last], strict=True)]


def match_block(documents: DataFrame, key: str, text: str, index: Index, digest: Column) -> DataFrame:
    """Each document's words, hit spans and items for one block of the benchmark."""
    sent = documents.sparkSession.sparkContext.broadcast(index)
    schema = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("n_words", pa.int64()),
                        ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                        ("items", pa.list_(pa.string()))])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, is_word = sent.value, letters_and_digits()
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part.column("text"), is_word)
                found: dict[int, list] = {}
                for length, starts, runs in occurrences(words, bounds, block):
                    rows = np.searchsorted(bounds, starts, side="right") - 1
                    cuts = np.flatnonzero(np.diff(rows)) + 1
                    for own, at in zip(np.split(starts, cuts), np.split(runs, cuts), strict=True):
                        if len(own):
                            row = int(np.searchsorted(bounds, own[0], side="right")) - 1
                            found.setdefault(row, []).append((length, own - bounds[row], at))
                hits, items = [None] * part.num_rows, [None] * part.num_rows
                for row, lists in found.items():
                    starts = np.concatenate([s for _, s, _ in lists])
                    ends = np.concatenate([s + n for n, s, _ in lists])
                    hits[row] = _spans(starts, ends)
                    numbers: set[int] = set()
                    for length, _, runs in lists:
                        _, first, of_run = block.runs[length]
                        for run in np.unique(runs):
                            numbers.update(of_run[first[run]:first[run + 1]].tolist())
                    items[row] = sorted({block.items[n] for n in numbers} - {None})
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("digest"), pa.array(np.diff(bounds)), pa.array(hits, schema.field("hits").type),
                     pa.array(items, schema.field("items").type)], schema=schema)

    return documents.select(F.col(key).cast("long").alias("key"), digest.alias("digest"), F.col(text).alias("text")).mapInArrow(match, FOUND)


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", span: int = 13, gram: int = 7) -> DataFrame:
    """One row per document: ``key``, n_words, hits (word spans) and items found in it.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  Null or empty texts have no words and no hits; items
    without words match nothing.  Items without an id still mark words but
    are not listed; repeated items count once.  Other columns are ignored.
    An empty benchmark leaves every document clean.  Keys are integers; rows
    with equal or null keys each keep a row of their own.
    """
    asked = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # With several blocks, key and text tell which results belong together; rows alike in both have the same result.
    digest = F.xxhash64(text) if blocks > 1 else F.lit(0).cast("long")
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        index = build_index([r.item for r in rows], [r.text for r in rows], span, gram)
        parts.append(match_block(documents, key, text, index, digest))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = (found.groupBy("key", "digest").agg(F.max("n_words").alias("n_words"), (F.count("*") / blocks).cast("int").alias("rows"),
                                          F.flatten(F.collect_list("hits")).alias("hits"),
                                          F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
                 .withColumn("hits", _joined_spans("hits")).withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))))
    return found.select(F.col("key").alias(key), "n_words", F.coalesce("hits", F.array()).alias("hits"),
                        F.coalesce("items", F.array()).alias("items"))


def _joined_spans(column: str):
    """Spans of several blocks, joined where they overlap or touch."""
    kind = "array<struct<first: int, last: int>>"
    return F.aggregate(
        F.array_sort(column), F.array().cast(kind),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["first"] <= F.element_at(done, -1)["last"] + 1),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["first"].alias("first"),
                F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last")))),
        ).otherwise(F.concat(done, F.array(x))))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words hit and items found per document; contaminated from one hit word in twenty."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return contaminated_spans(documents, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
