"""The term-count, TF-IDF and vocabulary jobs agree with Spark ML's IDF estimator."""

from __future__ import annotations

import math

from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from khabar.operators import corpus as C
from khabar.operators import features as Fe
from khabar.plans import model_jobs
from tests.conftest import data_dir

SF001 = data_dir("sf0.01")


def _raw(spark):
    filtered = model_jobs._filtered(spark, SF001)
    return Fe.hasher().transform(C.split_corpus(filtered))


def test_tfidf_weights_match_idf_model(spark):
    raw = _raw(spark)
    model = IDF(inputCol="raw_features", outputCol="w", minDocFreq=0).fit(raw.where("side = 'train'"))
    expected = {}
    for r in model.transform(raw).select("row_id", "raw_features", "w").collect():
        for i, tf, w in zip(r.raw_features.indices, r.raw_features.values, r.w.toArray()[r.raw_features.indices]):
            expected[(r.row_id, int(i))] = w
    got = {(r.row_id, r.bucket): r.weight for r in model_jobs.tfidf_weights(spark, SF001).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)


def test_idf_vocabulary_matches_idf_model(spark):
    raw = _raw(spark)
    model = IDF(inputCol="raw_features", outputCol="w", minDocFreq=0).fit(raw)
    doc_freq, idf = model.docFreq, model.idf.toArray()
    rows = model_jobs.idf_vocabulary(spark, SF001).collect()
    assert {r.bucket for r in rows} == {i for i, d in enumerate(doc_freq) if d > 0}
    for r in rows:
        assert r.df == doc_freq[r.bucket]
        assert math.isclose(r.idf, idf[r.bucket], rel_tol=1e-9, abs_tol=1e-12)
    sample = spark.createDataFrame([(r.sample_term,) for r in rows[:50]], "term string")
    for r in Fe.term_buckets(sample).collect():
        assert any(v.bucket == r.bucket and v.sample_term == r.term for v in rows)


def test_hash_term_counts_sum_to_token_counts(spark):
    counts = model_jobs.hash_term_counts(spark, SF001).groupBy("row_id").agg(F.sum("tf").alias("n"))
    tokens = model_jobs.remove_stop_words(spark, SF001).select("row_id", F.size("filtered").alias("n"))
    diff = counts.join(tokens, "row_id", "full_outer").where(
        F.coalesce(counts.n, F.lit(0)) != F.coalesce(tokens.n, F.lit(0)))
    assert diff.count() == 0
