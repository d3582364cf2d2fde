"""Passages that stand earlier in the corpus, removed byte by byte.

A window of ``LENGTH`` bytes is a repeat if the same bytes also start
earlier: in a document with a smaller key, or earlier in the same one.  Every
byte of a repeat goes.

Sending all windows through a shuffle would take many times the size of the
corpus, so windows are first put together.  Of the hashes of the short grams
in a window the smallest is its anchor.  Neighbouring windows mostly have one
anchor; such a run travels as one row, with a hash of all its bytes:

1. A run whose bytes all stand earlier as a run is a repeat as a whole.
2. Two runs with the same anchor and different bytes may still share some
   windows, as where a copied passage begins or ends.  Only of the first runs
   of this kind are the windows compared one by one.

Equal windows have equal anchors, so no repeat is missed.  Hashes have 64
bits.

A passage that stands in very many documents has one anchor in all of them,
each time in other surroundings.  So no group ever gets all runs of an anchor
or all places of a window: what a piece of text already tells is settled
there, and a group gets a few rows from each piece at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.llm.tables import annotated, narrowed
from khabar.llm.words import mix, slices, text_bytes
from khabar.operators.ordering import global_row_number
from khabar.sinks.files import written

LENGTH = 100
GRAM = 32
GRAMS = LENGTH - GRAM + 1

#: Bytes looked at together, and bytes of text for each of the groups that hashes are dealt into.
PIECE, GROUP_BYTES = 2 << 20, 8 << 20

#: Different runs with one anchor that a piece sends to the anchor's group; from two on the group knows that windows must be compared.
FEW = 4

#: Unclear runs whose windows are looked at together.
RUNS_AT_ONCE = 20_000

_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C13
_VALUES = np.random.default_rng(4_100).integers(1, 1 << 63, 256, dtype=np.uint64)


class Piece(NamedTuple):
    """Texts, or a part of one long text, with the key and place of each."""

    keys: np.ndarray
    begins: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Piece]]:
    """Cut a batch so that every window lies whole in exactly one piece."""
    for part in slices(batch, "text", PIECE):
        raw, offsets = text_bytes(part.column("text"))
        keys = part.column("key").to_numpy()
        if len(raw) <= PIECE:
            yield part, Piece(keys, np.zeros(len(keys), np.int64), raw, offsets)
            continue
        step = PIECE - LENGTH + 1
        for at in range(0, len(raw) - LENGTH + 1, step):
            own = raw[at:at + PIECE]
            yield part, Piece(keys, np.array([at]), own, np.array([0, len(own)]))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def gram_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams and of all windows, by joining those of half the length."""
    of = {1: _VALUES[raw]}
    for n in (1, 2, 4, 8, 16, 32):
        of[2 * n] = of[n][:-n] * _power(n) + of[n][n:]
        if n not in (4, 32):
            del of[n]
    m = len(raw) - LENGTH + 1
    return mix(of[32]), (of[64][:m] * _power(32) + of[32][64:64 + m]) * _power(4) + of[4][96:96 + m]


def starts_of_windows(piece: Piece) -> np.ndarray:
    """Which bytes begin a window that ends within the same text."""
    steps = np.zeros(len(piece.raw) + 1, np.int32)
    begins, ends = piece.offsets[:-1], piece.offsets[1:] - LENGTH + 1
    np.add.at(steps, begins[ends > begins], 1)
    np.add.at(steps, ends[ends > begins], -1)
    return np.cumsum(steps[:len(piece.raw) - LENGTH + 1]) > 0


def runs(piece: Piece) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: anchor, bytes (their hash), key, at (first start), n (windows)."""
    if len(piece.raw) < LENGTH:
        return {"anchor": np.zeros(0, np.uint64), "bytes": np.zeros(0, np.uint64)} | {x: np.zeros(0, np.int64) for x in ("key", "at", "n")}
    grams, windows = gram_hashes(piece.raw)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)  # of equal grams the first
    for n in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-n], least[n:])
    least = np.minimum(least[:len(windows)], least[GRAMS - 64:GRAMS - 64 + len(windows)])
    valid = starts_of_windows(piece)
    change = np.append(True, (least[1:] != least[:-1]) | (valid[1:] != valid[:-1]))
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(windows)) - 1
    first, last = first[valid[first]], last[valid[first]]
    row = np.searchsorted(piece.offsets, first, side="right") - 1
    n = last - first + 1
    return {"anchor": grams[least[first] & _PLACE],
            "bytes": mix(windows[first] * np.uint64(_BASE) + mix(windows[last]) + n.astype(np.uint64)),
            "key": piece.keys[row], "at": first - piece.offsets[row] + piece.begins[row], "n": n}


def first_of(same: np.ndarray, key: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each row is the earliest of those with an equal value."""
    order = np.lexsort((at, key, same))
    first = np.zeros(len(same), bool)
    first[order[np.append(True, same[order][1:] != same[order][:-1])[:len(same)]]] = True
    return first


def _joined(found: dict[str, np.ndarray], again: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Neighbouring runs that all repeat as one."""
    follows = np.append(False, again[1:] & again[:-1] & (found["key"][1:] == found["key"][:-1])
                        & (found["at"][1:] == found["at"][:-1] + found["n"][:-1]))[:len(again)]
    heads = np.flatnonzero(~follows)
    joined = {name: x[heads] for name, x in found.items()}
    if len(heads):
        joined["n"] = np.add.reduceat(found["n"], heads)
    return joined, again[heads]


def _dealt(columns: dict[str, np.ndarray], by: np.ndarray, groups: int, schema: pa.Schema) -> pa.RecordBatch:
    """One row for each group that gets anything, with its share of each column as a list."""
    group = (by % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    used, begins = np.unique(group[order], return_index=True)
    bounds = pa.array(np.append(begins, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(np.ascontiguousarray(x[order]).astype(schema.field(n).type.value_type.to_pandas_dtype())))
             for n, x in columns.items()]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *lists], schema=schema)


def _anywhere(found: dict[str, np.ndarray]) -> np.ndarray:
    """Values that spread rows over all groups, also if they stand at the same place of many texts."""
    return mix(found["key"].astype(np.int64).view(np.uint64) ^ mix(found["at"].astype(np.int64).view(np.uint64)))


def _nth_of(same: np.ndarray) -> np.ndarray:
    """How many rows with an equal value stand before each row."""
    order = np.argsort(same, kind="stable")
    _, begins, counts = np.unique(same[order], return_index=True, return_counts=True)
    nth = np.empty(len(same), np.int64)
    nth[order] = np.arange(len(same)) - np.repeat(begins, counts)
    return nth


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([x.flatten().to_numpy() for x in table.column(name).chunks] or [np.zeros(0, np.int64)])


#: What is known of a run before its group is looked at.
NEW, REPEAT, UNCLEAR = 0, 1, 2

FOUND = pa.schema([("key", pa.int64()), ("at", pa.int64()), ("n", pa.int32()), ("unclear", pa.bool_())])
FOUND_SQL = "key long, at long, n int, unclear boolean"
RUNS = pa.schema([("group", pa.int64()), ("anchor", pa.list_(pa.int64())), ("bytes", pa.list_(pa.int64())), ("key", pa.list_(pa.int64())),
                  ("at", pa.list_(pa.int64())), ("n", pa.list_(pa.int32())), ("known", pa.list_(pa.int8()))])
RUNS_SQL = "group long, anchor array<long>, bytes array<long>, key array<long>, at array<long>, n array<int>, known array<byte>"
WINDOWS = pa.schema([x for x in RUNS if x.name != "anchor"])
WINDOWS_SQL = RUNS_SQL.replace("anchor array<long>, ", "")


def _signed(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {n: x.view(np.int64) if x.dtype == np.uint64 else x for n, x in found.items()}


def dealt_runs(rows: DataFrame, groups: int) -> DataFrame:
    """All runs, those to compare with others in the group of their anchor."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, piece in (x for batch in batches for x in pieces(batch)):
            found = runs(piece)
            found, again = _joined(found, ~first_of(found["bytes"], found["key"], found["at"]))
            known = np.where(again, REPEAT, NEW)
            new = np.flatnonzero(~again)
            known[new[_nth_of(found["anchor"][new]) >= FEW]] = UNCLEAR
            yield _dealt(_signed(found) | {"known": known}, np.where(known == NEW, found["anchor"], _anywhere(found)), groups, RUNS)

    return rows.mapInArrow(send, RUNS_SQL)


def repeated_runs(rows: DataFrame, groups: int) -> DataFrame:
    """key, at, n, unclear: windows that are repeats, or unclear ones that need to be compared one by one."""
    def compare(table: pa.Table) -> pa.Table:
        anchor, same, key, at, n, known = (_flat(table, x) for x in RUNS.names[1:])
        new = np.flatnonzero(known == NEW)
        first = first_of(same[new], key[new], at[new])
        repeats = np.append(np.flatnonzero(known == REPEAT), new[~first])
        new = new[first]
        order = new[np.argsort(anchor[new], kind="stable")]
        equal = anchor[order][1:] == anchor[order][:-1]
        differ = order[np.append(False, equal) | np.append(equal, False)] if len(order) else order
        keep = np.concatenate([repeats, np.flatnonzero(known == UNCLEAR), differ])
        return pa.table([key[keep], at[keep], n[keep].astype(np.int32), np.arange(len(keep)) >= len(repeats)], schema=FOUND)

    return dealt_runs(rows, groups).groupBy("group").applyInArrow(compare, FOUND_SQL)


def windows_of(raw: np.ndarray, begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hashes of the n windows from each beginning on."""
    sizes = n + LENGTH - 1
    starts = np.cumsum(sizes) - sizes
    _, windows = gram_hashes(raw[np.repeat(begin - starts, sizes) + np.arange(sizes.sum())])
    return mix(windows[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())])


def dealt_windows(rows: DataFrame, unclear: DataFrame, groups: int) -> DataFrame:
    """All windows of the unclear runs, those to compare with others in the group of their bytes."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            raw, offsets = text_bytes(part.column("text"))
            wanted = part.column("runs")
            rows_of = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
            keys, (ats, sizes) = part.column("key").to_numpy(), (x.to_numpy().astype(np.int64) for x in wanted.flatten().flatten())
            for i in range(0, len(rows_of), RUNS_AT_ONCE):
                row, at, n = (x[i:i + RUNS_AT_ONCE] for x in (rows_of, ats, sizes))
                found = {"bytes": windows_of(raw, offsets[row] + at, n), "key": np.repeat(keys[row], n),
                         "at": np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum()), "n": np.ones(n.sum(), np.int64)}
                found, again = _joined(found, ~first_of(found["bytes"], found["key"], found["at"]))
                yield _dealt(_signed(found) | {"known": np.where(again, REPEAT, NEW)},
                             np.where(again, _anywhere(found), found["bytes"]), groups, WINDOWS)

    runs_of = unclear.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("runs"))
    return narrowed(rows, unclear, "key").join(runs_of, "key").select("key", "text", "runs").mapInArrow(send, WINDOWS_SQL)


def repeated_windows(rows: DataFrame, unclear: DataFrame, groups: int) -> DataFrame:
    """key, at, n: those windows of the unclear runs that are repeats."""
    def compare(table: pa.Table) -> pa.Table:
        same, key, at, n, known = (_flat(table, x) for x in WINDOWS.names[1:])
        new = np.flatnonzero(known == NEW)
        again = np.append(np.flatnonzero(known == REPEAT), new[~first_of(same[new], key[new], at[new])])
        return pa.table([key[again], at[again], n[again].astype(np.int32)], schema=pa.schema(list(FOUND)[:3]))

    return dealt_windows(rows, unclear, groups).groupBy("group").applyInArrow(compare, "key long, at long, n int")


def remove_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_bytes, kept (the bytes that stay), n_removed and n_spans (runs of bytes removed).

    Texts are taken as UTF-8.  What is a repeat depends on the whole texts,
    not on what is left of them.  A cut may fall within a character, so kept
    is binary.  Null texts count as empty, and texts under 100 bytes stay
    whole.  Keys are integers.  Rows with one key are documents of their own,
    one before the other, so one copy of a repeated row keeps its text.  Those
    without a key stand among the others as a hash of their text places them.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    if rows.groupBy("key").count().where("count > 1 OR key IS NULL").isEmpty():
        return cut_repeats(rows).withColumnRenamed("key", key)
    text_hash = F.xxhash64("text")
    placed = rows.withColumns({"place": F.coalesce("key", text_hash), "text_hash": text_hash})
    numbered = written(global_row_number(placed, ["place", "text_hash"], "number"), "numbered-documents")
    found = cut_repeats(numbered.select(F.col("number").alias("key"), "text")).withColumnRenamed("key", "number")
    return found.join(numbered.select("number", F.col("key").alias(key)), "number").select(key, *found.columns[1:])


def cut_repeats(rows: DataFrame) -> DataFrame:
    """key, n_bytes, kept, n_removed and n_spans of rows of key and text with a different key each."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    found = written(repeated_runs(rows, groups), "repeated-runs")
    windows = written(repeated_windows(rows, found.where("unclear"), groups), "repeated-windows")
    repeats = (found.where("not unclear").select("key", "at", "n").unionByName(windows)
               .groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("runs")))
    schema = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            raw, offsets = text_bytes(part.column("text"))
            out = []
            for own, begin, end in zip(part.column("runs"), offsets[:-1], offsets[1:], strict=True):
                text_of = raw[begin:end]
                if not own.is_valid:
                    out.append((len(text_of), text_of.tobytes(), 0, 0))
                    continue
                at, n = (x.to_numpy() for x in own.values.flatten())
                steps = np.zeros(len(text_of) + 1, np.int32)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + n + LENGTH - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(text_of), text_of[~gone].tobytes(), int(gone.sum()), spans))
            yield pa.RecordBatch.from_arrays([part.column("key"), *(pa.array(x, t) for x, t in zip(
                zip(*out, strict=True), schema.types[1:], strict=True))], schema=schema)

    return (annotated(rows, written(repeats, "repeats"), "key").select("key", "text", "runs")
            .mapInArrow(cut, "key long, n_bytes long, kept binary, n_removed long, n_spans long"))
