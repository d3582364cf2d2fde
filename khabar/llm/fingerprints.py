"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each set if more than half of the text's shingles
have it set in their hash.  Documents link when their fingerprints differ in at
most two bits.

Every bit position gets one of the seven non-zero vectors of three bits.  The
mask of each such vector v holds the positions whose vector has an odd number
of ones in common with v.  Two positions leave at least one v with which both
have an even number, so that mask holds neither of them: fingerprints that
differ there alone are equal under it.  Seven tables, one for each mask, thus
find every pair within the radius (Pagh, "CoveringLSH", 2018).

Fingerprints that meet in a table are not compared in pairs, as a group of
copies may hold very many.  Each is entered there as it is and with each single
bit outside the mask turned over.  Two fingerprints have an entry in common if,
and only if, they differ in two bits or fewer, and at most 65 share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from khabar.llm.texts import lowered, stretches
from khabar.operators.components import components
from khabar.sinks.files import written

#: Seed of the shingle hashes.
SEED = 42


def fingerprint(text: bytes, words_each: int) -> bytes:
    """The eight bytes of a text's fingerprint, zero without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for part in stretches(text):
        words = words[len(words) - words_each + 1:] if len(words) >= words_each else words
        words += part.split()  # bytes are split at ASCII white space alone
        shingles = zip(*(words[i:] for i in range(words_each)), strict=False)
        digests = b"".join([xxh64_digest(b" ".join(x), SEED) for x in shingles])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(digests) // 8
    if words and not total:
        return xxh64_digest(b" ".join(words), SEED)
    return np.packbits(2 * ones > total).tobytes()


def fingerprints(documents: DataFrame, words_each: int) -> DataFrame:
    """key and fingerprint, as a signed 64-bit integer, of the columns key and text."""
    schema = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = b"".join(fingerprint(x, words_each) for x in lowered(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.frombuffer(drawn, ">i8").astype(np.int64))], schema=schema)

    return documents.mapInArrow(draw, "key long, fingerprint long")


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def covering_masks() -> list[int]:
    """Seven masks of 64 bits; any two positions are both outside at least one of them."""
    vectors = [position % 7 + 1 for position in range(64)]
    return [sum(1 << position for position, own in enumerate(vectors) if (own & v).bit_count() % 2) for v in range(1, 8)]


def near_links(prints: DataFrame) -> DataFrame:
    """Links a, b that connect all fingerprints differing in at most two bits; ``prints`` holds each once."""
    masks = covering_masks()
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("masked"))
                       for i, mask in enumerate(masks)])
    entered = prints.select("fingerprint", F.inline(tables))
    met = (entered.groupBy("table", "masked").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
           .where("least != most").select("table", "masked"))
    # Nothing turned over, or one bit outside the table's mask.
    turns = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << i)) for i in range(64) if not mask >> i & 1]) for mask in masks])
    turned = entered.join(met, ["table", "masked"]).select(
        "fingerprint", F.explode(F.get(turns, F.col("table"))).alias("turn"), "table")
    shared = (turned.groupBy("table", F.col("fingerprint").bitwiseXOR(F.col("turn")).alias("entry"))
              .agg(F.collect_set("fingerprint").alias("found")).where(F.size("found") > 1))
    return shared.select(F.array_min("found").alias("a"), F.explode("found").alias("b")).where("a != b").distinct()


def fingerprint_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 3) -> DataFrame:
    """One row per document: ``key``, fingerprint (16 hexadecimal digits) and component_id.

    Words are runs of characters that are not ASCII white space, with A-Z
    lower-cased; repeated shingles count as often as they stand.  A text of
    fewer than ``words_each`` words is one shingle as a whole.  Null and empty
    texts have the fingerprint zero and link like any other.  component_id is
    the smallest key that links lead to.  Rows with one key are documents of
    their own; one without a key stays, and is null in component_id if all it
    links with have none.  Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    drawn = written(fingerprints(rows, words_each), "fingerprints")
    prints = written(drawn.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    parts = components(near_links(prints.select("fingerprint")))
    grouped = prints.join(parts, prints.fingerprint == parts.node)
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = grouped.join(least, "component").select("fingerprint", "component_id")
    named = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return drawn.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
