"""Row filters of a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.sinks.files import written

#: Bits of the membership filter: 1 MB, whatever the data.
FILTER_BITS = 1 << 23


def _parted(df: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` may be among ``ids``, and the others, which are not.

    The ids set bits in a filter of fixed size, which Spark sends to every
    executor and looks up without a Python process.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1  # the bitmap functions count from 1
    bits = written(ids.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("_part"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("_bits")), "key-filter")
    place = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = (F.bitmap_bucket_number(spot) == F.col("_part")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return df.join(F.broadcast(bits), is_set, "left_semi"), df.join(F.broadcast(bits), is_set, "left_anti")


def narrowed(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be among ``ids``, without a shuffle of ``df``.

    No wanted row is lost; some others may stay, so an exact join follows
    where that matters.
    """
    return _parted(df, ids, key)[0]


def without(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``ids``; only rows that may be are shuffled."""
    among, others = _parted(df, ids, key)
    return others.unionByName(among.join(ids, key, "left_anti"))


def annotated(df: DataFrame, notes: DataFrame, key: str) -> DataFrame:
    """Left join with ``notes`` that shuffles only rows of ``df`` which may have one."""
    among, others = _parted(df, notes, key)
    return among.join(notes, key, "left").unionByName(others, allowMissingColumns=True)
