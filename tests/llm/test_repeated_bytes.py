"""Repeated bytes against a look at every window."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from khabar.llm import repeated_bytes
from khabar.llm.repeated_bytes import dealt_runs, dealt_windows, remove_repeated_bytes, repeated_runs


def expected(rows):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda x: x[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            window = raw[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(window)
        out[key] = (len(raw), bytes(b for b, g in zip(raw, gone, strict=True) if not g), sum(gone),
                    sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)))
    return out


@pytest.mark.parametrize(("piece", "group"), [(4 << 20, 8 << 20), (3000, 20_000)])
def test_matches_look_at_every_window(spark, monkeypatch, piece, group):
    monkeypatch.setattr(repeated_bytes, "PIECE", piece)
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", group)
    rng = random.Random(6)
    made = lambda n: "".join(rng.choice("abcdé ñ\n") for _ in range(n))
    shared = [made(n) for n in (60, 95, 99, 100, 101, 130, 400, 2000)]
    texts = [made(rng.randrange(600)) + rng.choice(shared) + made(rng.randrange(200)) + rng.choice(shared) for _ in range(120)]
    texts += [x[rng.randrange(50):] for x in texts[:20]] + [texts[0]] * 3 + ["ab" * 900, "x" * 99, "x" * 100, "x" * 5000, made(9000) * 2]
    keys = rng.sample(range(-100, 9000), len(texts))
    rows = [*zip(keys, texts, strict=True), (9500, None), (9501, "")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_bytes int").repartition(3)
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_bytes(documents).collect()}
    right = expected(rows)
    assert found.keys() == right.keys()
    assert not [k for k in right if found[k] != right[k]]


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passage_in_many_surroundings_is_spread_over_groups(spark):
    rng = random.Random(8)
    made = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    note = made(300)
    rows = [(key, made(150) + note + made(150)) for key in range(3000)]
    documents = spark.createDataFrame(rows, "key long, text string").repartition(3)
    unclear = repeated_runs(documents, 50).where("unclear")
    for dealt in (dealt_runs(documents, 50), dealt_windows(documents, unclear, 50)):
        sizes = [r.n for r in dealt.groupBy("group").agg(F.sum(F.size("at")).alias("n")).collect()]
        assert len(sizes) == 50 and max(sizes) < 1.5 * sum(sizes) / 50
    found = {r.key: (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_bytes(documents, "key").collect()}
    assert found == expected(rows)


def test_repeated_rows_keep_one_copy(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(90)) + "0123456789" * 3
    rows = [(4, long), (4, long), (4, "other"), (None, long + "!"), (None, None), (9, long)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert sorted(r.n_removed for r in found)[:3] == [0, 0, 0] and sum(long.encode() in bytes(r.kept) for r in found) == 1
    assert all(r.n_bytes == len(r.kept) + r.n_removed for r in found)
