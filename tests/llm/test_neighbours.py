"""Nearest neighbours against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from khabar.llm import neighbours
from khabar.llm.neighbours import nearest_neighbours
from tests.conftest import data_dir


def exact(rows, queries, k=5):
    ids = np.array([i for i, _ in rows])
    table = np.array([v for _, v in rows], np.float32).astype(float)
    table /= np.sqrt((table ** 2).sum(1, keepdims=True))
    out = {}
    for query in queries:
        scores = np.round(table @ table[np.flatnonzero(ids == query)[0]], 12)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        out[query] = [(int(ids[i]), scores[i]) for i in order]
    return out


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(6).astype(np.float32).tolist()) for i in range(200)]
    rows += [(i, rows[3][1]) for i in range(300, 420)] + [(500, [2 * x for x in rows[3][1]])]
    odd = [(600, None), (650, [0.0] * 6), (700, [1.0, None] + [0.0] * 4), (750, [float("nan")] * 6), (800, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    found = by_query(nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")))
    right = exact(rows, [i for i, _ in rows if i % 50 == 0])
    assert found.keys() == right.keys()
    for query, hits in right.items():
        assert [i for i, _ in found[query]] == [i for i, _ in hits]
        assert [s for _, s in found[query]] == pytest.approx([s for _, s in hits])
    few = vectors.where("vec_id < 3")
    assert {q: len(x) for q, x in by_query(nearest_neighbours(few, few)).items()} == {0: 2, 1: 2, 2: 2}
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_recall_through_partitions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    monkeypatch.setattr(neighbours, "ROWS_AT_ONCE", 70)
    vectors = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    found = by_query(nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    right = exact(rows, [i for i, _ in rows if i % 10 == 0])
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in right[q]}) for q in right)
    assert hits >= 0.9 * sum(map(len, right.values()))
