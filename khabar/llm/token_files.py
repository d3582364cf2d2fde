"""Token ids of a corpus as flat binary files.

Each shard is three files of plain little-endian integers without headers:

``<name>.ids``   token ids, unsigned, 16 bits each if the vocabulary fits, else 32;
``<name>.idx``   64-bit offsets into them, one per document and one at the end;
``<name>.keys``  64-bit document keys.

Shards follow the order of the keys.  The manifest, a Parquet table with a row
per shard, holds each shard's base: the ids in all shards before it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from khabar.llm.words import slices

#: Pieces whose ids a Python process gathers before it drops those not used since it last had as many.
PIECES_KEPT = 250_000

#: Bytes of text encoded together; cut into words they take many times the room.
TEXT_BYTES = 4 << 20

#: A single space between two visible characters always begins a new piece of byte-level BPE.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")

#: Texts with other white space than single spaces and line ends between visible characters.
ODD_SPACE = (r"^[ \n]|[ \n]$|[ \n][ \n]|"
             r"[\t\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

SHARDS = "name string, first_key long, first_row long, n_docs long, n_tokens long, id_bytes int"

#: Stands in the files for a document without a key, which comes before all others.
NO_KEY = -(1 << 63)


def pieces(texts: pa.Array) -> tuple[pa.ListArray, set[str]]:
    """Cut texts where any byte-level BPE does; all but the first piece of each lack the space before them.

    The set holds pieces that may have white space elsewhere than at their beginning.
    """
    plain = lambda some: pc.split_pattern(pc.replace_substring(some, "\n", " \n"), " ")  # a line end is in the piece behind it
    odd = pc.match_substring_regex(texts, ODD_SPACE)
    if not odd.true_count:
        return plain(texts), set()
    cut = [BOUNDARY.split(x) for x in texts.filter(odd).to_pylist()]
    together = pa.concat_arrays([plain(texts.filter(pc.invert(odd))), pa.array(cut, pa.list_(texts.type))])
    is_odd = odd.to_numpy(zero_copy_only=False)
    place = np.where(is_odd, len(texts) - len(cut) + np.cumsum(is_odd), np.cumsum(~is_odd)) - 1
    return together.take(pa.array(place)), set().union(*cut)


class Encoder:
    """Encodes whole texts, looking each distinct piece up only once."""

    def __init__(self, definition: str, id_bytes: int) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = f"<u{id_bytes}"
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.leads = {lead: np.zeros(max(vocabulary.values()) + 1, bool) for lead in " \n"}
        for token, number in vocabulary.items():  # how byte-level BPE writes a space and a line end
            for lead, sign in ((" ", "\u0120"), ("\n", "\u010a")):
                self.leads[lead][number] = token.startswith(sign)
        self.marks = dict(zip(".,", self._ids([".", ","]), strict=True))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined_ids(self, lead: str, found: list[str]) -> list[bytes]:
        """Ids of each piece, encoded in one text in which every piece begins with ``lead`` and only there."""
        ids = np.array(self.tokenizer.encode_batch_fast([lead + lead.join(found)], add_special_tokens=False)[0].ids, self.kind)
        starts = np.flatnonzero(self.leads[lead][ids])
        assert len(starts) == len(found)
        raw, bounds = ids.tobytes(), [*(starts * ids.itemsize).tolist(), len(ids) * ids.itemsize]
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _learn(self, new: list[str], odd: set[str]) -> None:
        """Look up pieces; a full stop or comma behind a letter is a token of its own."""
        marked = [x for x in new if x.endswith((".", ",")) and x[-2:-1].isalpha()]
        groups: dict[str, list[str]] = {" ": [], "\n": [], "": []}
        for x in {x[:-1] for x in marked}.union(new).difference(marked, self.known):
            lead = "\n" if x[:1] == "\n" else " "
            groups[lead if x not in odd or x.split() == [x[lead == "\n":]] else ""].append(x)
        for lead in " \n":
            for at in range(0, len(groups[lead]), 1000):
                some = groups[lead][at:at + 1000]
                self.known.update(zip(some, self._joined_ids(lead, [x[lead == "\n":] for x in some]), strict=True))
        self.known.update(zip(groups[""], self._ids([x if x[:1] == "\n" else " " + x for x in groups[""]]), strict=True))
        self.known.update({x: self.known[x[:-1]] + self.marks[x[-1]] for x in marked})

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one behind the other, each with ``end_id``, and how many each has."""
        cut, odd = pieces(texts)
        bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        firsts = self._ids(coded.take(pa.array(bounds[:-1])).to_pylist())
        used = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self.known) > PIECES_KEPT:
            self.older, self.known = self.known, {}
        self.known.update({x: self.older[x] for x in used if x not in self.known and x in self.older})
        self._learn([x for x in used if x not in self.known], odd | {""})
        found = [*map(self.known.__getitem__, used), *firsts, np.array([end_id], self.kind).tobytes()]
        # A text is its first piece, the others and the end, each a number in ``found``.
        ends = bounds[1:] + np.arange(len(texts))
        which = np.full(bounds[-1] + len(texts), len(found) - 1)
        others = np.ones(len(which), bool)
        others[ends] = False
        which[others] = coded.indices.to_numpy()
        which[bounds[:-1] + np.arange(len(texts))] = len(used) + np.arange(len(texts))
        ids = np.frombuffer(b"".join(found), self.kind)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize
        starts = np.cumsum(sizes) - sizes
        n = sizes[which]
        upto = np.cumsum(n)
        return ids[np.repeat(starts[which] - upto + n, n) + np.arange(upto[-1])], np.diff(upto[ends], prepend=0)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, id_bytes: int) -> Encoder:
    """The encoder of this Python process, which later tasks find with its pieces."""
    return Encoder(definition, id_bytes)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id`` to each and write shards and manifest to ``folder``.

    ``folder`` is one that all executors share.  Null texts count as empty
    and give the end id alone; an empty table gives an empty manifest.
    Documents without a key come first, and rows with one key are documents of
    their own, in any order.  Other columns are ignored.  A task that runs twice writes its files under
    a new name, and the manifest names those of the run that counted.
    Returns the manifest.
    """
    from tokenizers import Tokenizer

    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    size = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    id_bytes = 2 if max(size - 1, end_id) < 1 << 16 else 4
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (part for batch in batches for part in slices(batch, "text", TEXT_BYTES))
        head = next(batches, None)
        if head is None:
            return
        encode = shared_encoder(sent.value, id_bytes)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, n_docs = uuid.uuid4().hex, 0, 0
        open_file = lambda kind: store.open_output_stream(f"{root}/{name}.{kind}")
        with open_file("ids") as ids, open_file("idx") as index, open_file("keys") as keys:
            for part in (x for first in ([head], batches) for x in first):
                coded, lengths = encode(part.column("text").fill_null(""), end_id)
                index.write((offset + np.cumsum(lengths) - lengths).astype("<i8").tobytes())
                keys.write(part.column("key").to_numpy().astype("<i8").tobytes())
                ids.write(coded.tobytes())
                offset, n_docs = offset + int(lengths.sum()), n_docs + len(lengths)
            index.write(np.array([offset], "<i8").tobytes())
        first_key, first_row = (head.column(x)[0].as_py() for x in ("key", "row"))
        yield pa.RecordBatch.from_pylist([{"name": name, "first_key": first_key, "first_row": first_row, "n_docs": n_docs,
                                           "n_tokens": offset, "id_bytes": id_bytes}],
                                         pa.schema([("name", pa.string()), ("first_key", pa.int64()), ("first_row", pa.int64()),
                                                    ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32())]))

    # The number of the row lets several shards share the rows of one key.
    (documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.monotonically_increasing_id().alias("row"),
                      F.col(text).alias("text"))
     .repartitionByRange("key", "row").sortWithinPartitions("key", "row")
     .mapInArrow(write, SHARDS).write.parquet(f"{folder}/shards"))
    before = Window.orderBy("first_key", "first_row").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(SHARDS).parquet(f"{folder}/shards")
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARDS + ", base long").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (its place in the whole corpus), n_tokens and ids_crc32.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit
    integers.  The files are mapped into memory, never read whole.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        for shard in (x for batch in batches for x in batch.to_pylist()):
            whole = lambda kind, of, shard=shard: np.frombuffer(
                store.open_input_file(f"{root}/{shard['name']}.{kind}").read_buffer(), of)
            offsets, keys = whole("idx", "<i8"), whole("keys", "<i8")
            ids = whole("ids", f"<u{shard['id_bytes']}")
            for at in range(0, len(keys), 10_000):
                cut = offsets[at:at + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:at + 10_000], mask=keys[at:at + 10_000] == NO_KEY), pa.array(cut[:-1] + shard["base"]), pa.array(np.diff(cut)),
                     pa.array(sums, pa.int64())], schema=schema)

    manifest = read_manifest(spark, folder)
    return (manifest.repartition(max(1, manifest.count()), "name")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
