"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from khabar.llm import texts
from khabar.llm.fingerprints import covering_masks, fingerprint, fingerprint_groups, near_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [x for x in "".join(" " if c in "\t\n\r\x0b\x0c" else c for c in words).split(" ") if x]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Component of every key, by comparing all pairs of distinct fingerprints."""
    of = {x: {x} for x in set(prints.values())}
    for a, b in itertools.combinations(of, 2):
        if (a ^ b).bit_count() <= 2 and of[a] is not of[b]:
            of[a] |= of[b]
            for x in of[b]:
                of[x] = of[a]
    least = {x: min(k for k, p in prints.items() if p in of[x]) for x in of}
    return {key: least[x] for key, x in prints.items()}


def test_two_positions_are_always_outside_one_mask():
    masks = covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in itertools.combinations(range(64), 2))
    assert all(m.bit_count() > 32 for m in masks)


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["Ab", "c,", "É", "\xa0x", "d\x1ce"]) + str(rng.randrange(200))
    rows = []
    for _ in range(40):
        text = [word() for _ in range(rng.choice([1, 2, 3, 5, 60, 300, 900]))]
        rows.append(" ".join(text))
        for _ in range(rng.randrange(8)):
            text[rng.randrange(len(text))] = word()
            rows.append(rng.choice([" ", "\n\t"]).join(text))
    rows += [None, "", " \n ", "one", "ONE", "one two"]
    keyed = list(zip(rng.sample(range(-100, 900), len(rows)), rows, strict=True))
    prints = {key: plain_fingerprint(text) for key, text in keyed}
    found = fingerprint_groups(spark.createDataFrame([(*r, 1) for r in keyed], "doc_id long, text string, fingerprint int")).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {
        key: (prints[key], least) for key, least in smallest_reachable(prints).items()}
    assert len(found) == len(rows) and len(set(prints.values())) < len(rows)


def test_links_every_pair_within_the_radius(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for x in list(prints):  # chains of ever more changed fingerprints, and a dense group
        for _ in range(rng.choice([3, 40])):
            prints.add(x := x ^ sum(1 << i for i in rng.sample(range(64), rng.choice([1, 2, 2, 3]))))
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    links = near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 4).count() == 0  # at most two steps
    prints = dict(enumerate(prints))
    part = {x: x for x in prints.values()}

    def root(x):
        while part[x] != x:
            x = part[x]
        return x

    for r in links.collect():
        part[root(r.a % (1 << 64))] = root(r.b % (1 << 64))
    wanted = smallest_reachable(prints)
    groups = {}
    for key, x in prints.items():
        groups.setdefault(root(x), set()).add(wanted[key])
    assert all(len(x) == 1 for x in groups.values()) and len(groups) == len(set(wanted.values()))


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = " ".join(f"word{i % 97}" for i in range(5000)).encode()
    whole = fingerprint(text, 3)
    monkeypatch.setattr(texts.stretches, "__defaults__", (100,))
    assert fingerprint(text, 3) == whole


def test_rows_without_key_and_repeated_keys(spark):
    rows = [(None, "a b c d"), (None, None), (4, "a b c d"), (7, "x y z"), (7, "x y z"), (7, None)]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, 4), (-1, 7), (4, 4), (7, 7), (7, 7), (7, 7)]
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
