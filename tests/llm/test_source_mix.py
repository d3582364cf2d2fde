"""Source targets against a plain resharing loop, and mixes against their targets."""

from __future__ import annotations

import random
import re

import pytest

from khabar.llm import source_mix


def expected_targets(sizes):
    names = sorted((x for x in sizes if x is not None), key=lambda x: x.encode()) + [None] * (None in sizes)
    weights = {x: [5, 2, 1][i % 3] for i, x in enumerate(names)}
    left, free, targets = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weights[x] for x in free)
        above = {x for x in free if left * weights[x] / total > 2 * sizes[x]}
        targets |= {x: 2 * sizes[x] if x in above else left * weights[x] / total for x in above or free}
        left -= sum(2 * sizes[x] for x in above)
        free = free - above if above else set()
    return targets


@pytest.mark.parametrize("together", [10_000, 100])
def test_sources_come_near_their_targets(spark, monkeypatch, together):
    monkeypatch.setattr(source_mix, "RANKED_TOGETHER", together)
    rng = random.Random(8)
    names = ["src1", "src10", "src2", "Zed", "ärger", None, "", "one"]
    rows = [(i, " \t".join(["w x"] * min(3000, int(rng.paretovariate(0.8) * 5))), "one" if i == 7 else rng.choice(names[:-1]))
            for i in range(1500)]
    rows += [(2000 + i, "same text again", "hot") for i in range(900)] + [(5000, None, "none"), (5001, "", "src1")]
    documents = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, target double")
    found = {r.doc_id: r for r in source_mix.mix_sources(documents, [5, 2, 1]).collect()}
    assert found.keys() == {r[0] for r in rows}
    sizes, taken = {}, {}
    for key, text, source in rows:
        r = found[key]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    targets = expected_targets(sizes)
    for key, _, source in rows:
        assert found[key].source_size == sizes[source]
        assert found[key].target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.01 * target, 5 if source != "one" else sizes["one"]), source
    again = source_mix.mix_sources(documents.repartition(7), [5, 2, 1]).collect()
    assert {r.doc_id: r.taken for r in again} == {k: r.taken for k, r in found.items()}


def test_empty_table(spark):
    assert source_mix.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), [5, 2, 1]).count() == 0
