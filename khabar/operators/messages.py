"""Broker message operators: decode, filter, identify, quarantine, encode.

A broker record carries ``topic`` (the channel, exposed as ``source``),
``partition``, ``offset``, ``timestamp`` and ``value`` bytes holding a UTF-8
JSON object ``{"title": .., "link": ..}``.  Records delivered twice share
(source, partition, offset) and are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khabar.functions.ids import message_uuid
from khabar.functions.json import is_json, json_object

KEY = ["source", "partition", "offset"]

# Fields read from a headline message; anything else in the object is ignored.
HEADLINE = "title: string, link: string"


def pinned(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    A filter on a computed column is normally pushed below the projection
    with the expression copied into it, so an expensive expression (a JSON
    parse) would run twice.  Producing the value from a one-element
    generator keeps later filters above it: one row out per row in.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(expr.alias(name)))))


def as_records(messages: DataFrame) -> DataFrame:
    """Broker rows -> ``source, partition, offset, ts, value`` (nothing decoded)."""
    return messages.select(
        F.col("topic").alias("source"), "partition", "offset",
        F.col("timestamp").alias("ts"), "value",
    )


def value_text(value: Column) -> Column:
    """Value bytes read as UTF-8; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_messages(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Add ``title``, ``link`` and ``corrupt`` decoded from ``value``.

    A JSON object gives the values of the exact keys ``title`` and ``link``
    (strings as they are, numbers and objects as compact JSON text, missing or
    null as null).  Text that is not JSON, or JSON that is not an object, is
    marked corrupt with null fields.  Empty and null values are not corrupt.
    """
    out = pinned(records, json_object(value_text(F.col("value")), HEADLINE), "_h").withColumns({
        "title": F.col("_h.title"),
        "link": F.col("_h.link"),
        "corrupt": F.coalesce(F.col("_h").isNull() & (F.length("value") > 0), F.lit(False)),
    }).drop("_h")
    return out if keep_value else out.drop("value")


def is_titled(title: Column | None = None) -> Column:
    """Title present and non-empty (a whitespace-only title counts)."""
    title = F.col("title") if title is None else title
    return title.isNotNull() & (F.length(title) > 0)


def keep_titled(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty title; rows without a link stay."""
    return df.where(is_titled(F.col("title")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (source, partition, offset); copies of a record are identical.

    Deduplicating on the three key columns (carrying the rest along) is
    cheaper than hashing whole rows with their value bytes, and on a stream
    keeps only the key in the state store.
    """
    return records.dropDuplicates(KEY)


def replay_copies(records: DataFrame) -> DataFrame:
    """One row per record key with the number of copies delivered.

    Copies are identical rows, so grouping on the whole row is grouping on
    the key, and it stays a hash aggregate combined before the shuffle.
    """
    return records.groupBy(*KEY, "ts", "value").agg(F.count(F.lit(1)).alias("copies"))


def assign_ids(df: DataFrame) -> DataFrame:
    """Add ``uuid``, a UUID-shaped id derived from the record key alone."""
    return df.withColumn("uuid", message_uuid())


def quarantine_reason(value: Column | None = None) -> Column:
    """Why a record yields no titled headline, or null when it does.

    Reasons in order of precedence: null_value, empty_value, bad_encoding,
    malformed, not_object, no_title.
    """
    value = F.col("value") if value is None else value
    text = value_text(value)
    parsed = json_object(text, HEADLINE)
    titled = is_titled(parsed.getField("title"))
    return (F.when(value.isNull(), "null_value")
            .when(F.length(value) == 0, "empty_value")
            .when(titled, F.lit(None))
            .when(~F.is_valid_utf8(value.cast("string")), "bad_encoding")
            .when(~is_json(text), "malformed")
            .when(parsed.isNull(), "not_object")
            .otherwise("no_title"))


def split_quarantine(records: DataFrame):
    """(good, quarantined): titled records continue, the rest keep their raw value and reason."""
    tagged = pinned(records, quarantine_reason(F.col("value")), "reason")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def encode_headline(title: Column | None = None, link: Column | None = None) -> Column:
    """UTF-8 JSON ``{"title": .., "link": ..}`` with an explicit null link."""
    title = F.col("title") if title is None else title
    link = F.col("link") if link is None else link
    return F.encode(F.to_json(F.struct(title.alias("title"), link.alias("link")),
                              {"ignoreNullFields": "false"}), "UTF-8")


def publish_frame(headlines: DataFrame, channel: Column | None = None) -> DataFrame:
    """Add the broker ``topic`` and message ``value`` columns (unkeyed records)."""
    channel = F.col("source") if channel is None else channel
    return headlines.withColumns({"topic": channel, "value": encode_headline()})


def late_records(records: DataFrame, max_lag_seconds: int = 7200, block_size: int = 1_000_000) -> DataFrame:
    """Records whose time lags the largest earlier-offset time of their partition.

    ``lag_seconds`` is the largest ``ts`` among records of the same (source,
    partition) with a smaller offset, minus the record's ``ts``, in whole
    seconds; records lagging by more than ``max_lag_seconds`` are returned.

    The running maximum is computed in two levels so that no task has to hold
    a whole partition log: offsets are cut into blocks of ``block_size``; a
    window inside each block gives the in-block maximum so far, and a window
    over the (small) table of per-block maxima gives the carry from earlier
    blocks.  Input must hold one row per record key.
    """
    from pyspark.sql import Window

    blocked = records.withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)))
    part = ["source", "partition"]
    in_block = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    block_max = blocked.groupBy(*part, "_block").agg(F.max("ts").alias("_bmax"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*part, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    prev = F.greatest(F.col("_in_block"), F.col("_carry"))
    lag_micros = F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("ts"))
    return (blocked.withColumn("_in_block", F.max("ts").over(in_block))
            .join(carry, part + ["_block"], "left")
            .withColumn("_prev", prev)
            .where(lag_micros > F.lit(max_lag_seconds * 1_000_000))
            .withColumn("lag_seconds", F.floor(lag_micros / F.lit(1_000_000)).cast("long"))
            .drop("_block", "_in_block", "_carry", "_prev"))
