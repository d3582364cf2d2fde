"""File-fed streams: page snapshots and feed documents arriving in folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.operators import extract as X
from khabar.operators import feeds as Fd
from khabar.operators.messages import encode_headline, is_titled


def flatten_feed_stream(docs: DataFrame) -> DataFrame:
    """Feed documents as they arrive -> one row per data point (stateless)."""
    return Fd.flatten_documents(docs).select(*Fd.FLAT_COLUMNS)


def page_headlines_stream(pages: DataFrame, rules: DataFrame, sites: DataFrame) -> DataFrame:
    """New home pages -> titled headline rows with channel and fetch time (stateless)."""
    home = X.pages_of_layout(pages, rules, sites, None, "home")
    rows = X.extract_headlines(home, keep=["page_id", "site_id", "fetched_at"])
    channels = sites.select("site_id", "channel")
    return (rows.where(is_titled(F.col("title"))).join(channels, "site_id")
            .select("page_id", "pos", "channel", "fetched_at", "title", "link"))


def page_messages_stream(pages: DataFrame, rules: DataFrame, sites: DataFrame) -> DataFrame:
    """New home pages -> a broker message for each titled headline, keyed by where it stands: ``<page_id>:<pos>``."""
    rows = page_headlines_stream(pages, rules, sites)
    return rows.select(F.col("channel").alias("topic"), F.encode(F.concat_ws(":", "page_id", "pos"), "UTF-8").alias("key"),
                       encode_headline().alias("value"))
