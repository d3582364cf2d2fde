"""Toxicity scores on held-out documents.  Texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from khabar.llm.toxicity import SHARES, Ratios, added_up, contexts, held_out_scores, toxicity_scores


def test_finds_held_out_toxic_documents(spark):
    rng = random.Random(9)
    word = lambda: "w" + str(int(rng.paretovariate(0.7)) % 5000)
    rows, labels = [], []
    for key in range(3000):
        text, toxic = [word() for _ in range(rng.randrange(5, 200))], key % 8 == 0
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["Blorp", "snark", "GRUB,"]))
        rows.append((key, " ".join(text), "x"))
        labels.append((key, int(toxic)))
    rows += [(5000, None, "x"), (5001, "", "x"), (5002, "blorp", "x")]
    labels += [(5000, None), (6000, 1), (5001, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r for r in held_out_scores(documents, marks).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    unseen = [(found[k].predicted, t) for k, t in labels[:3000] if found[k].held_out]
    assert sum(a == b for a, b in unseen) >= 0.98 * len(unseen)
    assert [found[k].predicted for k in (5000, 5001, 5002)] == [0, 0, 1]


def test_finds_toxic_expressions_of_ordinary_words(spark):
    rng = random.Random(4)
    common = ["go", "jump", "lake", *(f"w{i}" for i in range(60))]
    rows, labels = [], []
    for key in range(3000):
        text, toxic = [rng.choice(common) for _ in range(40)], key % 6 == 0
        text = [x for i, x in enumerate(text) if (text[i - 1], x) not in {("go", "jump"), ("jump", "lake")}]
        at = rng.randrange(len(text))
        text[at:at] = ["go", "jump", "lake"] if toxic else ["lake", "jump", "go"]
        rows.append((key, " ".join(text)))
        labels.append((key, int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = held_out_scores(documents, spark.createDataFrame(labels, "doc_id long, toxic int")).where("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in found) >= 0.97 * len(found)


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(documents, none).agg(F.sum("predicted")).first()[0] == 0
    assert toxicity_scores(documents.limit(0), none).count() == 0


def test_ratios_are_looked_up_by_the_whole_hash():
    hashes = np.array([5, 5 + (1 << 40), (1 << 64) - 1], np.uint64)
    ratios = Ratios.by(hashes[::-1], np.array([3.0, 2.0, 1.0]))
    assert ratios.of(np.append(hashes, np.uint64(6))).tolist() == [1.0, 2.0, 3.0, 0.0]
    assert Ratios.by(hashes[:0], np.zeros(0)).of(hashes).tolist() == [0.0] * 3


def test_a_task_passes_each_pair_on_once_and_in_order_of_its_word():
    parts = [tuple(np.array(x) for x in part) for part in (([7, 5, 7], [1, 2, 9], [1, 0, 1], [0, 2, 0]), ([5, 7], [2, -3], [4, 0], [1, 1]))]
    word, before, toxic, ordinary = (x.tolist() for x in added_up(parts))
    assert word == [5, 7, 7, 7]
    assert [x % SHARES for x in before] == [2, 1, 1, 5]
    assert dict(zip(before, zip(toxic, ordinary))) == {2: (4, 3), 1: (1, 0), 9: (1, 0), -3: (0, 1)}


def test_pairs_count_by_the_documents_that_hold_them(spark):
    texts = [("a b a b", 1), ("A b c", 0), ("a b", 0), ("c b", 1), (None, 0), ("a, b", 1), ("a b", 0)]
    rows = contexts(spark.createDataFrame(texts, "text string, toxic int").repartition(3)).collect()
    assert [(x.toxic, x.ordinary) for x in rows if x.before is not None] == [(2, 3), (2, 3)]  # a at the start and b after a; others are rare
    # a: first or after b; b: after a or c; c: first or after b.
    assert sorted((x.toxic, x.ordinary, x.toxic_pairs, x.ordinary_pairs) for x in rows if x.before is None) == [
        (1, 1, 1, 1), (2, 1, 3, 3), (2, 1, 3, 3)]
