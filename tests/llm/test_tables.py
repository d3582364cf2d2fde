"""Row filters by key."""

from __future__ import annotations

from pyspark.sql import functions as F

from khabar.llm.tables import annotated, narrowed, without


def test_filters_equal_joins_and_start_no_python_process(spark):
    rows = spark.range(20_000).unionByName(spark.sql("select cast(null as bigint) as id union all select 21L"))
    ids = spark.range(0, 60_000, 21)
    kept = narrowed(rows, ids, "id")
    assert kept.join(ids, "id").count() == rows.join(ids, "id").count() == 954
    assert kept.count() < 1_100
    left = without(rows, ids, "id")
    assert left.exceptAll(rows.join(ids, "id", "left_anti")).count() == 0 and left.count() == rows.count() - 954
    noted = annotated(rows, ids.withColumn("note", F.lit("x")), "id")
    assert noted.agg(F.count("*"), F.count("note")).first() == (rows.count(), 954)
    for result in (kept, left, noted):
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_filter_without_ids(spark):
    rows, none = spark.range(10), spark.range(0)
    assert narrowed(rows, none, "id").count() == 0
    assert without(rows, none, "id").count() == 10
