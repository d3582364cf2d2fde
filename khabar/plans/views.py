"""Answering SQL questions over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, views: dict, sql: str) -> DataFrame:
    """Register each DataFrame under its name as a temporary view and run ``sql``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
