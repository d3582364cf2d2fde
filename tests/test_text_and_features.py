"""Text normalization, tokenization, stop words, hashing and IDF on hand-made rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from khabar.functions.text import normalize_arabic, strip_whitespace, words
from khabar.operators import features as Fe


def test_normalize_arabic_examples_and_idempotence(spark):
    rows = [("أَخْبَارُ الريـــاضة",), ("إلى..المدينة ٢٠",), ("  A  b!  ",), ("",), ("ٱلقرآن، مستشفى؟",)]
    df = spark.createDataFrame(rows, "t string").withColumn("n", normalize_arabic("t"))
    once = [r.n for r in df.collect()]
    assert once[0] == "اخبار الرياضه"
    assert once[1] == "الي المدينه 20"
    assert once[2] == "A b"
    assert once[3] == ""
    assert once[4] == "القران مستشفي"
    again = df.select(normalize_arabic("n").alias("m")).collect()
    assert [r.m for r in again] == once


def test_strip_and_words_use_unicode_white_space(spark):
    df = spark.createDataFrame([("\n\t a b  c　",), (None,)], "t string")
    got = df.select(strip_whitespace("t").alias("s"), words("t").alias("w")).collect()
    assert got[0].s == "a b  c"
    assert got[0].w == ["a", "b", "c"]
    assert got[1].s is None


def test_tokenizer_matches_model_stage(spark):
    cases = ["A  b ", " a", "", "  ", "x..y", "a b", "Tab\tand\nline"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)] + [(99, None)], "row_id long, title string")
    got = {r.row_id: r.tokens for r in Fe.tokenize(df).collect()}
    assert got[0] == ["a", "", "b"]
    assert got[1] == ["", "a"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["x..y"]
    assert got[5] == ["a b"]
    assert got[6] == ["tab", "and", "line"]
    assert 99 not in got


def test_stop_words_keep_order_repeats_and_empties(spark):
    df = spark.createDataFrame([(["a", "", "b", "c", "b", "A"],)], "tokens array<string>")
    out = Fe.remove_stop_words(df, ["a", "b c"]).first().filtered
    assert out == ["", "b", "c", "b"]


def test_hash_buckets_match_reference_values(spark):
    terms = spark.createDataFrame([(t,) for t in ["a", "abc", "spark", "", "سوق", "رياضة"]], "term string")
    got = {r.term: r.bucket for r in Fe.term_buckets(terms).collect()}
    assert got == {"a": 107107, "abc": 204392, "spark": 173558, "": 249180, "سوق": 205442, "رياضة": 174574}


def test_term_counts_and_idf(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["a", "c", "c"])], "row_id long, filtered array<string>")
    counts = Fe.hash_term_counts(docs)
    c_bucket = Fe.term_buckets(spark.createDataFrame([("c",)], "term string")).first().bucket
    row3 = {r.bucket: r.tf for r in counts.where("row_id = 3").collect()}
    assert row3[c_bucket] == 2.0
    idf = Fe.idf_weights(counts, 3)
    by_bucket = {r.bucket: r.idf for r in idf.collect()}
    assert math.isclose(by_bucket[107107], 0.0, abs_tol=1e-12)
    assert math.isclose(by_bucket[c_bucket], math.log(4 / 2), rel_tol=1e-9)
    weighted = Fe.tfidf(counts, idf, 3)
    w = weighted.where((F.col("row_id") == 3) & (F.col("bucket") == c_bucket)).first()
    assert math.isclose(w.weight, 2 * math.log(2), rel_tol=1e-9)
    unseen = Fe.tfidf(spark.createDataFrame([(9, 5, 1.0)], "row_id long, bucket int, tf double"), idf, 3).first()
    assert math.isclose(unseen.idf, math.log(4), rel_tol=1e-9)


def test_term_counts_agree_with_spark_idf_model(spark):
    from pyspark.ml.feature import IDF

    docs = spark.createDataFrame([(1, ["x", "y"]), (2, ["x"]), (3, ["z", "z", "x"])], "row_id long, filtered array<string>")
    raw = Fe.hasher().transform(docs)
    model = IDF(inputCol="raw_features", outputCol="f", minDocFreq=0).fit(raw)
    ours = {r.bucket: r.idf for r in Fe.idf_weights(Fe.hash_term_counts(docs), 3).collect()}
    spark_idf = model.idf.toArray()
    for bucket, value in ours.items():
        assert math.isclose(spark_idf[bucket], value, rel_tol=1e-9, abs_tol=1e-12)


def test_sql_normalization_equals_column_normalization(spark):
    from khabar.functions.text import normalize_arabic_sql

    rows = [("أَخْبَارُ الريـــاضة",), ("إلى..المدينة ٢٠",), ("  A  b!  ",), ("a'b\\c",), (None,)]
    df = spark.createDataFrame(rows, "title string")
    got = df.select(normalize_arabic("title").alias("a"), F.expr(normalize_arabic_sql("title")).alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_classifier_with_normalization_scores_and_reloads(spark, scratch):
    from khabar.operators import classifier as K

    # Made-up labelled titles; spelling variants must land on the same tokens.
    rows = [("أخبار الرياضة اليوم", "sport"), ("اخبار الرياضه اليوم", "sport"), ("سوق الأسهم", "economie"),
            ("سوق الاسهم", "economie"), ("مباراة الفريق", "sport"), ("أسعار النفط", "economie")]
    train = spark.createDataFrame(rows, "title string, topic string")
    model = K.train(train, ["اليوم"], K.ClassifierConfig(normalize=True))
    path = f"{scratch}/m"
    K.save(model, path)
    scored = K.score(K.load(path), spark.createDataFrame([("أخبارُ الرياضة",), ("سوقُ الأسهم",)], "title string"))
    assert [r.predicted for r in scored.orderBy("title").collect()] == ["sport", "economie"]


ARABIC_SAMPLE = ("ابتثجحخدذرزسشصضطظعغفقكلمنهوي" "آأإٱىة" "ًٌٍَُِّْٰـ" "٠١٢٣٤٥٦٧٨٩" "،؛؟!.,:\"'“”«»()-"
                 " \t\n  　" "abcXYZ0123")


def test_normalization_is_idempotent_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=st.sampled_from(list(ARABIC_SAMPLE)), max_size=40), min_size=1, max_size=200))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("n", normalize_arabic("t"))
        rows = df.select("n", normalize_arabic("n").alias("m")).collect()
        for r in rows:
            assert r.n == r.m
            assert r.n == r.n.strip() and "  " not in r.n
            assert not any(c in r.n for c in "ًٌٍَُِّْٰـآأإٱىة٠١٢٣٤٥٦٧٨٩")

    check()
