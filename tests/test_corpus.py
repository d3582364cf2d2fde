"""Corpus operators: cap, shuffle, split, ordering, merges and label checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from khabar.operators import corpus as C
from khabar.operators import reports as R
from khabar.operators.ordering import global_row_number
from khabar.operators.similarity import similar_pairs
from khabar.plans import corpus_jobs
from tests.conftest import data_dir

T0 = dt.datetime(2025, 3, 1)


def corpus_rows(spark):
    # Made-up corpus rows: repeats, padding, a title under two topics, nulls and the placeholder.
    rows = [
        (1, "عاجل خبر ", "sport", T0), (2, "\n  عاجل خبر", "sport", T0 + dt.timedelta(1)),
        (3, "عاجل خبر", "economie", T0), (4, None, "sport", T0), (5, "No title", "sport", T0),
        (6, " No title ", "economie", T0), (7, "x", "divers", T0 - dt.timedelta(1)), (8, "x", "divers", T0),
    ]
    return spark.createDataFrame(rows, "row_id long, title string, topic string, crawled_at timestamp")


def test_split_is_disjoint_complete_and_layout_free(spark):
    corpus = corpus_jobs._corpus(spark, data_dir("sf0.01"))
    a = {r.row_id: r.side for r in C.split_corpus(corpus).collect()}
    b = {r.row_id: r.side for r in C.split_corpus(corpus.repartition(7)).collect()}
    assert a == b
    assert len(a) == corpus.where("title IS NOT NULL").count()
    by_title = corpus.where("title IS NOT NULL").select("row_id", "title").collect()
    sides = {}
    for r in by_title:
        sides.setdefault(r.title, set()).add(a[r.row_id])
    assert all(len(s) == 1 for s in sides.values())


def test_shuffle_is_a_seeded_permutation(spark):
    corpus = corpus_jobs._corpus(spark, data_dir("sf0.01"))
    first = {r.row_id: r.seq for r in C.shuffle_corpus(corpus).collect()}
    second = {r.row_id: r.seq for r in C.shuffle_corpus(corpus.repartition(5)).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    assert first != {k: i + 1 for i, k in enumerate(sorted(first))}
    other = {r.row_id: r.seq for r in C.shuffle_corpus(corpus, seed=7).collect()}
    assert other != first


def test_global_row_number_matches_sorting(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    got = [r.k for r in global_row_number(df, ["k"], "seq", parts=6).orderBy("seq").collect()]
    assert got == sorted(r.k for r in df.collect())


def test_cap_keeps_earliest_per_topic(spark):
    capped = C.cap_per_group(corpus_rows(spark), n=2).collect()
    per_topic = {}
    for r in capped:
        per_topic.setdefault(r.topic, []).append((r.rank, r.row_id))
    assert sorted(per_topic["sport"]) == [(1, 1), (2, 4)]
    assert sorted(per_topic["divers"]) == [(1, 7), (2, 8)]


def test_merge_distinct_strips_and_keeps_first(spark):
    got = {(r.title, r.topic): (r.row_id, r.copies) for r in C.merge_distinct(corpus_rows(spark)).collect()}
    assert got[("عاجل خبر", "sport")] == (1, 2)
    assert got[("عاجل خبر", "economie")] == (3, 1)
    assert got[("No title", "sport")] == (5, 1)
    assert got[("x", "divers")] == (7, 2)
    assert len(got) == 5


def test_conflicting_labels_skip_placeholder(spark):
    got = [tuple(r) for r in C.conflicting_labels(corpus_rows(spark)).collect()]
    assert got == [("عاجل خبر", ["economie", "sport"], 3)]


def test_titles_for_topic_exact_and_ordered(spark):
    rows = corpus_rows(spark).union(
        corpus_rows(spark).limit(1).select(F.lit(99).cast("long"), F.lit("y"), F.lit("Sport"), F.lit(T0)))
    got = [(r.seq, r.row_id) for r in C.titles_for_topic(rows, "sport").orderBy("seq").collect()]
    assert got == [(1, 1), (2, 2), (3, 4), (4, 5)]


def test_word_frequencies_skip_null_titles(spark):
    df = spark.createDataFrame([("a b a", "t"), (None, "t"), ("b c", "u")], "title string, topic string")
    got = {r.word: (r.n, r.rank) for r in R.word_frequencies(df, k=3).collect()}
    assert got == {"a": (2, 1), "b": (2, 2), "t": (2, 3)}


def test_similar_pairs_match_brute_force(spark):
    titles = ["a b c d e", "a b c d f", "a b c d e f", "x y", "x y z", "p q r s t u v w x y",
              "p q r s t u v w x z", "solo", "a b c d e"]
    df = spark.createDataFrame([(t,) for t in titles], "norm_title string")
    got = {(r.title_a, r.title_b): r.jaccard for r in similar_pairs(df).collect()}
    expected = {}
    uniq = sorted(set(titles))
    for i, a in enumerate(uniq):
        for b in uniq[i + 1:]:
            sa, sb = set(a.split()), set(b.split())
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                expected[(a, b)] = j
    assert got == expected


def test_null_topic_is_its_own_group(spark):
    df = spark.createDataFrame([("a", "sport"), ("b", None), ("c", None), (None, "sport")], "title string, topic string")
    got = {r.topic: (r.n, r.share) for r in R.topic_distribution(df).collect()}
    assert got == {"sport": (2, 0.5), None: (2, 0.5)}
