"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two documents link when their shingle sets overlap by a given share of their
union.  The join works on a sketch of each set, the shingles with the
smallest hashes.  Sketch shingles are put in order of how many documents
share them, the rarest first.  Two linked documents then share a shingle in a
short prefix of that order.  A rare shingle is looked up alone.  Frequent
shingles are split into classes, the prefix is extended by one for each class,
and two linked documents without a rare shingle in common must share two
frequent ones of one class, so pairs within a class are looked up.  What is
found this way is verified on the whole sets.

The sketch holds ``SKETCH`` shingles.  Linked documents share half of it or
more but for a chance of about 1e-9 a pair, which is what the prefixes allow
for; sets smaller than the sketch are compared whole and leave nothing out.

Groups of copies do not give all their pairs: equal sets count as one, and the
others are first compared with one document of each group they were found in.
Documents that this leaves unconnected are looked up again by the rarest
shingles of their whole sets, which rules out copies that each have many words
of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khabar.llm.tables import narrowed
from khabar.llm.words import mix, not_white_space, run_hashes, slices, word_hashes
from khabar.operators.components import components
from khabar.sinks.files import written

#: Shingles in a sketch.
SKETCH = 96

#: A shingle that more documents share is frequent.
RARE = 32

#: Classes of frequent shingles.
CLASSES = 12

#: Documents with at least this percentage of their union in common share half of their sketches, but for a chance of about 1e-9.
LEAST_PERCENT = 80

#: Smaller sets look up frequent shingles alone, as their prefixes have no room for the extension.
LEAST_FOR_PAIRS = 24


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts, not_white_space())
    runs = run_hashes(words, words_each)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words_each:
            own = np.sort(runs[start:end - words_each + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif end > start:
            yield run_hashes(words[start:end], int(end - start))
        else:
            yield words[:0]


def sketches(documents: DataFrame, words_each: int) -> DataFrame:
    """key, n (set size), two digests of the whole set and its smallest shingles."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("digest_a", pa.int64()), ("digest_b", pa.int64()),
                        ("sketch", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            sizes, digests, least = [], [], []
            for own in shingle_sets(part.column("text"), words_each):
                sizes.append(len(own))
                digests.append((own.sum(dtype=np.uint64), (own * (own >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)))
                least.append(own[:SKETCH].view(np.int64))
            a, b = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64).T
            bounds = np.append(0, np.cumsum([len(x) for x in least])).astype(np.int32)
            flat = np.concatenate(least) if least else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(sizes, pa.int64()), pa.array(a.copy()), pa.array(b.copy()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], schema=schema)

    return documents.mapInArrow(sketch, "key long, n long, digest_a long, digest_b long, sketch array<long>")


def look_ups(n: int, shared: list[dict], percent: int) -> set[int]:
    """What a set of ``n`` shingles is looked up by; ``shared`` are those of its sketch that others have too."""
    size = min(n, SKETCH)
    whole = n * 100 <= SKETCH * percent  # then all sets it may link with are whole in their sketches
    in_common = -(-n * percent // 100) if whole else SKETCH // 2
    alone = size - len(shared)  # shingles of no other document come first
    order = sorted((x["held"], x["token"]) for x in shared)
    prefix = order[:max(0, size - in_common + 1 - alone)]
    found = {token for held, token in prefix if held <= RARE or n * percent < LEAST_FOR_PAIRS * 100}
    if n >= LEAST_FOR_PAIRS:
        classes: dict[int, list[int]] = {}
        for held, token in order[:max(0, size - in_common + 1 + CLASSES - alone)]:
            if held > RARE:
                classes.setdefault(token % CLASSES, []).append(token)
        for own in classes.values():
            found.update(hash((own[i], own[j])) for i in range(len(own)) for j in range(i + 1, len(own)))
    return found


def found_by(shared: DataFrame, percent: int) -> DataFrame:
    """sign, key, n, own: a row for everything that a document is looked up by; own counts what few others share."""
    schema = pa.schema([("sign", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("own", pa.int64())])

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for row in batch.slice(at, 1000).to_pylist():
                    own = min(row["n"], SKETCH) - sum(x["held"] > RARE for x in row["shared"])
                    rows += [(x, row["key"], row["n"], own) for x in look_ups(row["n"], row["shared"], percent)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else ([], [], [], []))], schema=schema)

    return shared.mapInArrow(signs, "sign long, key long, n long, own long")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs a, b whose whole sets overlap enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], schema=schema).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
            .join(sets.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def whole_sets(documents: DataFrame, words_each: int) -> DataFrame:
    """key, set: all shingle hashes of a document, sorted, as bytes."""
    schema = pa.schema([("key", pa.int64()), ("set", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            own = [x.tobytes() for x in shingle_sets(part.column("text"), words_each)]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(own, pa.binary())], schema=schema)

    return documents.mapInArrow(sets, "key long, set binary")


def found_by_whole_sets(sets: DataFrame, percent: int) -> DataFrame:
    """sign, key, n, place: the rarest shingles of whole sets, one look-up for each range of sizes a partner may have.

    The closer two sizes are, the more the sets must share and the fewer
    shingles are looked up.  place counts the rarer shingles of the set.
    """
    token_schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("token", pa.int64())])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, own in zip(batch.column("key"), batch.column("set"), strict=True):
                own = np.frombuffer(own.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), x, np.int64)) for x in (key.as_py(), len(own))] + [pa.array(own)], schema=token_schema)

    tokens = sets.mapInArrow(members, "key long, n long, token long")
    held = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    shared = (tokens.join(held, "token").groupBy("key")
              .agg(F.first("n").alias("n"), F.collect_list(F.struct("held", "token")).alias("shared")))
    schema = pa.schema([("sign", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("place", pa.int64())])

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n, own in zip(batch.column("key").to_pylist(), batch.column("n").to_pylist(), batch.column("shared"), strict=True):
                counts, ids = (own.values.field(x).to_numpy() for x in ("held", "token"))
                ids = ids[np.lexsort((ids, counts))].view(np.uint64)
                alone = n - len(ids)
                found = []
                for size, least in partner_sizes(n, percent):
                    in_common = -(-percent * (n + least) // (100 + percent))
                    pair = sorted((size, size_range(n)))
                    found.append(mix(ids[:max(0, n - in_common + 1 - alone)] + np.uint64(pair[0] * 100_003 + pair[1])))
                places = np.concatenate([np.arange(len(x)) + alone for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.full(len(places), key, np.int64)),
                     pa.array(np.full(len(places), n, np.int64)), pa.array(places)], schema=schema)

    return shared.mapInArrow(signs, "sign long, key long, n long, place long")


def size_range(n: int) -> int:
    """Number of the range of set sizes that ``n`` is in; a range ends some 5 % above its start."""
    return int(math.log(n) / math.log(1.05))


def partner_sizes(n: int, percent: int) -> list[tuple[int, int]]:
    """Ranges of the set sizes that may link with ``n``, each with a size that none of them is below."""
    smallest, largest = -(-n * percent // 100), n * 100 // percent
    return [(x, max(smallest, int(1.05 ** x))) for x in range(size_range(smallest), size_range(largest) + 1)]


def divided(rows: DataFrame) -> DataFrame:
    """The rows whose sign leads to several parts, with the part that most of them are in as ``main``."""
    split = (rows.groupBy("sign", "part").agg(F.count("*").alias("rows")).groupBy("sign")
             .agg(F.max(F.struct("rows", "part"))["part"].alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    return rows.join(split.drop("parts"), "sign")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``key``, n_shingles and component_id.

    Words are runs of characters that are not ASCII white space, with A-Z
    lower-cased.  A shingle is ``words_each`` words in a row; a shorter text
    is one shingle as a whole, and a null or empty one has none and links
    with nothing.  Documents link when their sets have ``percent`` of their
    union in common.  component_id is the smallest key that links lead to.
    Keys are integers and identify a document; other columns are ignored.
    A ``percent`` below 80 is refused, as links could be missed.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    drawn = written(sketches(rows, words_each), "shingle-sketches")
    same = ["digest_a", "digest_b", "n"]
    classes = written(drawn.where("n > 0").groupBy(*same).agg(F.min("key").alias("first")), "equal-sets")
    tokens = (drawn.join(classes.select(F.col("first").alias("key")), "key", "left_semi")
              .select("key", "n", F.explode("sketch").alias("token")))
    held = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    shared = (tokens.join(held, "token").groupBy("key")
              .agg(F.first("n").alias("n"), F.collect_list(F.struct("held", "token")).alias("shared")))
    signs = found_by(shared, percent)
    signs = written(signs, "look-ups")
    # The head of a group is the document with the least of its own: the text that the others were made from, if it is there.
    groups = (signs.groupBy("sign").agg(F.min(F.struct("own", (-F.col("n")).alias("less"), "key", "n")).alias("head"), F.count("*").alias("rows"))
              .where("rows > 1"))
    similar = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    grouped = written(signs.join(groups.select("sign", "head"), "sign"), "look-up-groups")
    pairs = written(grouped.select(F.col("head.key").alias("a"), F.col("key").alias("b"), "n", F.col("head.n").alias("m"))
                    .where("a != b").where(similar).select("a", "b").distinct(), "pairs")
    asked = grouped.select("key").distinct()
    sets = written(whole_sets(narrowed(rows, asked, "key"), words_each), "shingle-sets")
    links = written(verified(pairs, sets, percent), "near-links")
    parts = components(links)

    # Documents found together but not connected yet are looked up again, by their whole sets.
    placed = grouped.join(parts, grouped.key == parts.node, "left").select("sign", "key", F.coalesce("component", "key").alias("part"))
    open_ends = written(divided(placed).select("key", "part").distinct(), "unconnected")
    finer = found_by_whole_sets(sets.join(open_ends.select("key"), "key", "left_semi"), percent).join(open_ends, "key")
    apart = written(divided(finer), "unconnected-look-ups")
    other = apart.select("sign", F.col("key").alias("b"), F.col("n").alias("m"), F.col("place").alias("place_b"), F.col("part").alias("other"))
    # All that two sets share comes at or after the places of the first shingle they share.
    enough = f"{100 + percent} * least(n - place, m - place_b) >= {percent} * (n + m)"
    rest = (apart.where("part != main").withColumnRenamed("key", "a").join(other, "sign").where("part != other").where(enough)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    late = written(verified(rest, sets, percent), "near-links")
    if late.limit(1).count():
        parts = components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))
    named = classes.join(parts, classes["first"] == parts.node, "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return (drawn.select("key", *same).join(named, same, "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))
