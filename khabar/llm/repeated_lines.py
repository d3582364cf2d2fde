"""Lines that many documents repeat, such as menus and licence notes, kept only once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.llm.words import WHITE_SPACE, slices


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of a line without white space at its ends and with A-Z in lower case; None if it is too short."""
    line = line.strip(WHITE_SPACE)
    if len(line) < least or len(line.decode()) < least:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 40,
                        least_documents: int = 5) -> DataFrame:
    """One row per document: ``key``, kept_text, n_lines (before) and n_dropped.

    A line of at least ``least_chars`` characters that stands in at least
    ``least_documents`` documents stays in the one with the largest key and
    goes from all others; lines are compared without white space at their
    ends and without regard to A-Z's case.  The other lines stay in order.  A null or empty text
    is one empty line.  Rows with one key are one document to the count, and
    each gets a row; those without a key keep all their lines and count for
    nothing.  Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    line_schema = pa.schema([("key", pa.int64()), ("line", pa.binary())])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            keys, found = [], []
            for doc, value in zip(part.column("key").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), strict=True):
                own = {line_key(x, least_chars) for x in (value or b"").split(b"\n")} - {None}
                keys += [doc] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.binary())], schema=line_schema)

    held = rows.mapInArrow(lines, "key long, line binary")
    repeated = (held.groupBy("line").agg(F.count_distinct("key").alias("n"), F.max("key").alias("keeper"))
                .where(F.col("n") >= least_documents).select("line", "keeper"))
    dropped = (held.join(repeated, "line").where("key != keeper")
               .groupBy("key").agg(F.collect_list("line").alias("dropped")))
    result = pa.schema([("key", pa.int64()), ("kept_text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            kept, before, gone = [], [], []
            texts = part.column("text").cast(pa.binary()).to_pylist()
            for value, lost in zip(texts, part.column("dropped").to_pylist(), strict=True):
                own = (value or b"").split(b"\n")
                lost = set(lost or ())
                stay = [x for x in own if line_key(x, least_chars) not in lost] if lost else own
                kept.append(b"\n".join(stay))
                before.append(len(own))
                gone.append(len(own) - len(stay))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(kept, pa.binary()).cast(pa.string()),
                                              pa.array(before, pa.int64()), pa.array(gone, pa.int64())], schema=result)

    return (rows.join(dropped, "key", "left").select("key", "text", "dropped")
            .mapInArrow(reassemble, "key long, kept_text string, n_lines long, n_dropped long")
            .withColumnRenamed("key", key))
