"""Similar titles against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from khabar.operators.similarity import similar_pairs


@pytest.mark.parametrize(("num", "den"), [(4, 5), (1, 3)])
def test_matches_comparison_of_all_pairs(spark, num, den):
    rng = random.Random(3)
    titles = {" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(9))) for _ in range(120)}
    sets = {t: set(t.split()) for t in titles if t}
    expected = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets
                if a < b and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])}
    found = similar_pairs(spark.createDataFrame([(t,) for t in [*titles, None]], "norm_title string"), num, den).collect()
    assert {(r.title_a, r.title_b): r.jaccard for r in found} == pytest.approx(expected)
    assert len(found) == len(expected)
