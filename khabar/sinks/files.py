"""File sinks with one set of options for writing and reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khabar.session import work_dir

# CSV options shared by writer and reader so every value round-trips:
# quotes escaped by doubling, an explicit null marker distinct from the empty
# string, no trimming, and multi-line values allowed on read.
CSV_NULL = "\\N"
CSV_COMMON = {"header": "true", "quote": '"', "escape": '"', "nullValue": CSV_NULL, "encoding": "UTF-8"}
CSV_WRITE = {**CSV_COMMON, "quoteAll": "true", "emptyValue": '""',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {**CSV_COMMON, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)})


def marked_texts(df: DataFrame) -> DataFrame:
    """Texts that read like the null marker, with one backslash more, so that null and text differ."""
    return _texts(df, lambda x: F.when(x.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), x)).otherwise(x))


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, overwriting; no index column is added."""
    marked_texts(df).write.mode(mode).options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`export_csv` with an explicit schema."""
    stored = spark.read.options(**CSV_READ).schema(schema).csv(path)
    return _texts(stored, lambda x: F.when(x.rlike(r"^\\{2,}N\z"), F.substring(x, 2, F.length(x))).otherwise(x))


def export_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list | None = None) -> None:
    """Write Parquet (overwriting by default), optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, replacing whatever was at ``path``; nulls written explicitly."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write to the shared work folder and read back.

    Later steps then start from files that outlive any executor instead of
    computing the rows again.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
