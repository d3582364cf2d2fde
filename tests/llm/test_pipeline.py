"""Steps from raw documents to a training mix."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import mix


def test_mix_keeps_rows_without_id_and_repeated_rows(spark, scratch):
    rows = [(None, "a b c", "x"), (1, "d e f", "x"), (1, "d e f", "x"), (2, "g h i", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = Counter(tuple(r) for r in mix(spark, documents, scratch).collect())
    assert found.keys() == set(rows)
    assert found[rows[0]] <= 2 and found[rows[1]] in (2, 4) and found[rows[3]] <= 2
