"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from khabar.llm import contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def expected(documents, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    rows = {}
    for key, text in documents:
        w, hit, found = words(text), set(), set()
        for run, own in windows.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i:i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= own
        names = sorted(str(x) for x in found if x is not None)
        rows[key] = (len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                     len(hit) > 0 and 20 * len(hit) >= len(w))
    return rows


def tables():
    """Made-up texts: few words, so that runs repeat, with items planted whole, in part and changed."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "Bé", "c3", "D", "e", "ß", "g"]) for _ in range(n))
    items = [(i, text(rng.choice([13, 14, 30, 60]))) for i in range(12)]
    items += [(20, "short Item of five words"), (21, "one"), (22, ""), (23, None), (3, items[3][1]), (3, text(20)),
              (None, text(15)), (24, "... !!"), (25, items[0][1] + " x")]
    documents = [(i, text(rng.choice([0, 1, 12, 13, 40, 300]))) for i in range(40)]
    for i in range(40, 80):
        whole = rng.choice([t for _, t in items if t]).split(" ")
        cut = whole[rng.randrange(3):len(whole) - rng.randrange(3)]
        documents.append((i, text(rng.randrange(60)) + ".\n" + ", ".join(cut).upper() + "! " + text(rng.randrange(60))))
    documents += [(90, None), (91, ""), (92, "one"), (93, "x " * 5000 + "short item, OF five words")]
    return documents, items


@pytest.mark.parametrize("block_bytes", [16 << 20, 300])
def test_matches_word_by_word_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    documents, items = tables()
    result = contamination.contamination_report(
        spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, n_words string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in result} == expected(documents, items)
    assert len(result) == len(documents)


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in contamination.contamination_report(documents, items).collect()] == [(1, 2, 0, 0)]
    assert contamination.contamination_report(documents.limit(0), items).count() == 0


def test_repeated_and_null_keys_keep_their_rows_at_any_size(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, passage), (None, "other words"), (1, passage + " end"), (1, "more words here"), (2, passage), (2, passage)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage), ("b", "x " * 50), ("c", "y " * 50)], "item_id string, text string")
    found = []
    for size in (16 << 20, 100):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        result = contamination.contaminated_spans(documents, benchmark).collect()
        found.append(sorted(str((r.doc_id, r.n_words, r.hits, r["items"])) for r in result))
    assert found[0] == found[1] and len(found[0]) == len(rows)
