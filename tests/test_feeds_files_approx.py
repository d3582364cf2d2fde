"""Feed flattening and validation, file round trips, and approximate statistics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from khabar.operators import approx as A
from khabar.plans import message_jobs
from khabar.sinks.files import export_csv, read_csv, write_json_lines
from khabar.sources.corpus import read_corpus
from tests.conftest import data_dir

# Made-up feed bodies covering the flattening rules.
BODIES = [
    (1, 200, '{"meta":{"code":1,"name":"alpha"},"data":[{"day":"01-02-2025","value":"1.5"},'
             '{"day":"02-02-2025","value":"2.5"}],"status":"ok"}'),
    (2, 200, '{"meta":{"code":2,"name":"beta"},"data":[]}'),
    (3, 200, '{"meta":{"code":"3","name":"gamma"},"data":null}'),
    (4, 200, '{"meta":null,"data":[{"day":"03-02-2025","value":"N.A."}]}'),
    (5, 500, "<html>error</html>"),
    (6, 200, '{"meta":{"code":7},"data":[{"day":"04-02-2025","value":""},{"day":"04-02-2025","value":"3"}]'),
]


def feed_docs(spark):
    return spark.createDataFrame(BODIES, "doc_id long, http_status int, body string")


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up titles with quotes, commas, newlines, padding, no-break spaces and nulls.
    rows = [(1, 'a "quoted", title ', "l"), (2, "two\nlines", None), (3, "", "x"), (4, None, ""),
            (5, " حروف عربية ", "\\N literal"), (6, "  ", ",")]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("link", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    export_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, schema).collect())
    assert back == sorted(rows)


def test_corpus_json_overwrite_and_array_files(spark, scratch):
    path = os.path.join(scratch, "corpus")
    old = spark.createDataFrame([(99, "old", "x")], "row_id long, title string, topic string")
    new = spark.createDataFrame([(1, "\n  a ", "sport"), (2, None, "divers"), (3, "No title", "economie")],
                                "row_id long, title string, topic string")
    write_json_lines(old, path)
    write_json_lines(new, path)
    assert sorted(tuple(r) for r in read_corpus(spark, path).collect()) == sorted(tuple(r) for r in new.collect())
    arrays = os.path.join(scratch, "arrays")
    os.makedirs(arrays)
    with open(os.path.join(arrays, "one.json"), "w", encoding="utf-8") as f:
        f.write('[\n {"row_id": 1, "title": "\\n  a ", "topic": "sport"},\n {"row_id": 2, "title": null,'
                ' "topic": "divers"},\n {"row_id": 3, "topic": "economie", "title": "No title"}\n]\n')
    got = sorted(tuple(r) for r in read_corpus(spark, arrays, json_array=True).collect())
    assert got == sorted(tuple(r) for r in new.collect())


def test_approx_statistics_meet_their_bounds(spark):
    folder = data_dir("sf0.01")
    titled = message_jobs.titled_headlines(spark, folder).withColumn("day", F.to_date("ts")).cache()
    exact = {(r.source, r.day): r.n for r in titled.groupBy("source", "day").agg(
        F.countDistinct("title").alias("n")).collect()}
    approx = {(r.source, r.day): r.approx_titles for r in
              A.approx_distinct_per_group(titled, ["source", "day"], "title", "approx_titles").collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert (approx[k] == n) if n < 100 else abs(approx[k] - n) <= 0.05 * n
    lengths = titled.withColumn("len", F.length("title"))
    q = {r.source: r for r in A.length_quantiles(lengths, ["source"], "len").collect()}
    for source, rows in lengths.groupBy("source").agg(F.sort_array(F.collect_list("len")).alias("l")).collect():
        n = len(rows)
        for target, value in ((0.5, q[source].p50), (0.9, q[source].p90), (0.99, q[source].p99)):
            ranks = [i + 1 for i, v in enumerate(rows) if v == value]
            assert ranks and min(abs(r - target * n) for r in ranks) <= 0.01 * n + 1
    top = {r.word: r.est_n for r in A.frequent_words(titled, 20).collect()}
    from collections import Counter

    exact_words = Counter(w for r in titled.select("title").collect() for w in r.title.split())
    ranked = exact_words.most_common()
    twentieth = ranked[19][1]
    assert len(top) == 20
    assert all(top[w] == exact_words[w] for w in top)
    assert {w for w, c in ranked if c > twentieth} <= set(top)
