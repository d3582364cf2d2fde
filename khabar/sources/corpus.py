"""Labelled-corpus files: one JSON array per file, or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def read_corpus(spark: SparkSession, path: str, json_array: bool = False,
                schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """Read corpus files with an explicit schema (no inference).

    ``json_array=True`` reads files that each hold one JSON array of objects
    (a whole file is one record set, so such files are not split); JSON Lines
    files are split freely.  Missing fields read as null.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if json_array:
        reader = reader.option("multiLine", "true")
    return reader.option("recursiveFileLookup", "true").json(path)
