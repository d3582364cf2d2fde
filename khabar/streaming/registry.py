"""The registry of headlines: one row per site and title, kept up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_KEY = ("source", "title")

#: How what is known of a headline from earlier batches and from a new one becomes one row.
MERGED = {"first_ts": "min(first_ts)", "last_ts": "max(last_ts)", "sightings": "sum(sightings)",
          "link": "max_by(link, last_key)", "last_key": "max(last_key)"}


def summarize(records: DataFrame) -> DataFrame:
    """Registry rows of one batch: first and last time, sightings, link of the latest record."""
    latest = F.struct("ts", "partition", "offset")
    return records.groupBy(*REGISTRY_KEY).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("sightings"),
        F.max_by("link", latest).alias("link"), F.max(latest).alias("last_key"))
