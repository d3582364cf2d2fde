"""Stores whose files are replaced: no row lost or doubled, whatever happens meanwhile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from khabar.operators import classifier as K
from khabar.plans.store_jobs import compact_store, refresh_topics
from khabar.sinks import file_store
from khabar.sinks.file_store import FileStore
from tests.compare import spark_rows

SCHEMA = "title string, n long, source string, day date"


def append(spark, store, rows, files=1):
    new = spark.createDataFrame([(title, n, source, None) for title, n, source in rows], SCHEMA)
    new.repartition(files).write.mode("append").partitionBy(*store.partition_by).parquet(store.path)


@pytest.fixture()
def store(spark, scratch):
    """Six small files for each of three sources; names and titles are made up to be awkward."""
    made = FileStore(f"{scratch}/a store", spark.createDataFrame([], SCHEMA).schema, ("source", "day"))
    for i in range(6):
        append(spark, made, [(x, i, source) for source in ("it's 5:30%", "b", None) for x in (" a\t", None, "")])
    return made


def test_merging_keeps_every_row_once(spark, store):
    before = spark_rows(store.read(spark))
    found = {x.source: x[2:] for x in compact_store(spark, store).collect()}
    assert found == {"it's 5:30%": (18, 6, 1), "b": (18, 6, 1), None: (18, 6, 1)}
    assert len(before) == 54 and spark_rows(store.read(spark)) == before
    assert {x[2:] for x in compact_store(spark, store).collect()} == {(18, 1, 1)}
    append(spark, store, [("new", 9, "b")])
    assert store.read(spark).count() == 55
    assert {x.source: x[2:] for x in compact_store(spark, store).collect()}["b"] == (19, 2, 1)
    assert store.read(spark).count() == 55
    assert store.read_with_files(spark).select("file").distinct().count() == 3


def test_large_partitions_get_several_files(spark, scratch):
    store = FileStore(f"{scratch}/store", spark.createDataFrame([], SCHEMA).schema, ("source",))
    for i in range(5):
        append(spark, store, [(f"title {i} {j}", j, "a") for j in range(3000)])
    size = store.read_with_files(spark).select("file", "file_bytes").distinct().agg(F.sum("file_bytes")).first()[0]
    first = compact_store(spark, store, file_bytes=size // 2 + 1).first()
    assert (first.rows, first.files_before) == (15000, 5) and first.files_after <= 2
    assert store.read(spark).distinct().count() == 15000
    assert compact_store(spark, store, file_bytes=size // 2 + 1).first().files_after == first.files_after


def test_rows_appended_meanwhile_stay(spark, store):
    def change(rows):
        append(spark, store, [("late", 7, "b")])
        return rows.withColumn("n", F.lit(-1).cast("long"))

    store.replace(spark, change, "changed")
    assert {x.n: x["count"] for x in store.read(spark).groupBy("n").count().collect()} == {-1: 54, 7: 1}


def test_a_stop_or_another_job_changes_nothing(spark, store, monkeypatch):
    before = spark_rows(store.read(spark))

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(file_store, "write_note", stopped)
    with pytest.raises(KeyboardInterrupt):
        compact_store(spark, store)
    monkeypatch.undo()
    assert spark_rows(store.read(spark)) == before

    def change(rows):
        compact_store(spark, store)
        return rows

    with pytest.raises(RuntimeError, match="another job"):
        store.replace(spark, change, "changed")
    assert spark_rows(store.read(spark)) == before


def test_empty_store(spark, scratch):
    store = FileStore(f"{scratch}/none", spark.createDataFrame([], SCHEMA).schema, ("source", "day"))
    assert store.read(spark).count() == compact_store(spark, store).count() == 0


def test_stored_headlines_get_the_topics_of_the_new_model(spark, scratch):
    def model(name, topics):
        rows = [(word, topics[word]) for word in topics for _ in range(5)]
        K.save(K.train(spark.createDataFrame(rows, "title string, topic string"), []), f"{scratch}/{name}")
        return f"{scratch}/{name}"

    path = model("new", {"ball": "sport", "vote": "politics"})
    rows = [("1", "a", "ball", 5, "politics"), ("2", "a", "ball", 5, "politics"), ("3", "b", "vote", 5, "politics"), ("4", "b", "ball", 0, "sport")]
    old = spark.createDataFrame(rows, "uuid string, source string, title string, topic_id int, topic string")
    old.write.partitionBy("source").parquet(f"{scratch}/store")
    store = FileStore(f"{scratch}/store", old.schema, ("source",))
    changes = {tuple(x) for x in refresh_topics(spark, store, path).collect()}
    assert changes == {("a", "politics", "sport", 2), ("b", "politics", "politics", 1), ("b", "sport", "sport", 1)}
    expected = K.score(K.load(path), old).select("uuid", "source", "title", "topic_id", F.col("predicted").alias("topic"))
    assert spark_rows(store.read(spark)) == spark_rows(expected)
    assert all(x.old_topic == x.new_topic for x in refresh_topics(spark, store, path).collect())
