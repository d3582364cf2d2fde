"""Resampling against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from khabar.llm import texts
from khabar.llm.resampling import resample_to_target


def features(text, most_words):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i:i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)], len(words)


def expected(rows, target, most_words, buckets=10_000):
    place = lambda x: crc32(x.encode()) % buckets
    s, t = (Counter(place(f) for x in of for f in features(x, most_words)[0]) for of in ([x for _, x in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    found, eligible = {}, []
    for key, text in rows:
        own, n_words = features(text, most_words)
        weight = sum(gain(place(x)) for x in own)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[key] = [len(own), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, key))
    for rank, (_, key) in enumerate(sorted(eligible)[:len(eligible) // 10], 1):
        found[key][3] = rank
    return {key: tuple(x) for key, x in found.items()}


@pytest.mark.parametrize("most_words", [1, 3])
def test_matches_plain_version(spark, monkeypatch, most_words):
    monkeypatch.setattr(texts.stretches, "__defaults__", (50,))  # as if all texts were very long
    rng = random.Random(8)
    word = lambda: rng.choice(["Data", "é", "x9", "Ünd", "ok"]) + str(int(rng.paretovariate(0.8)) % 300)
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "\x00 ", " - "]) for _ in range(n))
    rows = [(key, text(rng.choice([1, 5, 19, 20, 21, 60, 200]))) for key in rng.sample(range(5000), 400)]
    rows += [(6000, None), (6001, ""), (6002, " .,")]
    target = [text(30).replace("Data", "ok") for _ in range(20)] + [None, ""]
    found = resample_to_target(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, rank int"),
                               spark.createDataFrame([(x,) for x in target], "text string"), most_words=most_words).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows, target, most_words)


def test_draws_documents_like_the_target(spark):
    rng = random.Random(2)
    text = lambda subject: " ".join(rng.choice(subject) + str(rng.randrange(40)) for _ in range(60))
    documents = spark.createDataFrame([(i, text("ab" if i % 10 else "xb")) for i in range(1000)], "doc_id long, text string")
    drawn = resample_to_target(documents, spark.createDataFrame([(text("x"),) for _ in range(50)], "text string")).where("rank > 0").collect()
    assert len(drawn) == 100 and all(r.doc_id % 10 == 0 for r in drawn)


def test_odd_tables(spark):
    rows = [(None, "a " * 30), (1, "b " * 30), (1, "b " * 30), *((i, "c " * 30) for i in range(2, 30))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    none = documents.limit(0)
    found = resample_to_target(documents, none).collect()
    assert len(found) == len(rows) and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resample_to_target(none, documents).count() == 0
