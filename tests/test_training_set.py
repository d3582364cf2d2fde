"""The training set: every headline once, contradictory ones set aside."""

from __future__ import annotations

from collections import defaultdict

from khabar.operators.corpus import headlines_with_topics, normalize_titles
from khabar.plans.page_jobs import build_training_set, extract_archive_titles
from khabar.sources.tables import read_table
from tests.conftest import data_dir


def test_headlines_are_gathered_whatever_their_spelling(spark):
    rows = [("أخبار", "sport", "corpus"), (" اخبار\n", "sport", "page"), ("x", "sport", "page"), ("x!", "divers", "corpus"),
            ("No title", "sport", "page"), (None, "sport", "page"), ("...", "sport", "page"), ("y", None, "page"), ("z", None, "page"), ("z", "sport", "page")]
    found = headlines_with_topics(spark.createDataFrame(rows, "title string, topic string, origin string"))
    assert {x.norm_title: (x.topics, x.agreed, x.corpus_rows, x.page_rows) for x in found.collect()} == {
        "اخبار": (["sport"], True, 1, 1), "x": (["divers", "sport"], False, 1, 1), "y": ([], False, 0, 1), "z": (["sport"], False, 0, 2)}


def test_set_and_conflicts_hold_every_headline(spark, scratch):
    folder = data_dir("sf0.01")
    found = {x.norm_title: x for x in build_training_set(spark, folder, scratch).collect()}
    groups = defaultdict(list)
    for rows, origin in ((read_table(spark, folder, "topic_corpus"), "corpus"), (extract_archive_titles(spark, folder), "page")):
        for x in normalize_titles(rows.select("title", "topic")).collect():
            if x.norm_title not in ("", "No title"):
                groups[x.norm_title].append((x.topic, origin, x.title.strip()))
    conflicts = {x.norm_title: set(x.topics) for x in spark.read.parquet(f"{scratch}/conflicts").collect()}
    assert conflicts == {x: {y[0] for y in rows} for x, rows in groups.items() if len({y[0] for y in rows}) > 1}
    assert set(found) == set(groups) - set(conflicts)
    for name, x in found.items():
        origins = [y[1] for y in groups[name]]
        assert (x.topic, x.corpus_rows, x.page_rows) == (groups[name][0][0], origins.count("corpus"), origins.count("page"))
        assert x.title in {y[2] for y in groups[name]}
    corpus = spark.read.json(f"{scratch}/corpus")
    assert corpus.columns == ["title", "topic"]
    assert sorted((x.title, x.topic) for x in corpus.collect()) == sorted((x.title, x.topic) for x in found.values())
