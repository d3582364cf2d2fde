"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from khabar.llm import near_duplicates
from khabar.llm.near_duplicates import near_duplicate_groups
from khabar.operators.components import components


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [x for x in "".join(" " if c in "\t\n\r\x0b\x0c" else c for c in words).split(" ") if x]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    part = {x: x for x in nodes}

    def root(x):
        while part[x] != x:
            x = part[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        part[max(a, b)] = min(a, b)
    return {x: root(x) for x in nodes}


def expected(rows):
    sets = {key: shingles(text) for key, text in rows}
    keys = [x for x in sets if sets[x]]
    links = [(a, b) for a in keys for b in keys
             if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    parts = smallest_reachable(sets, links)
    return {key: (len(sets[key]), parts[key]) for key in sets}


def made_up_rows():
    """Texts with exact copies, chains of ever more changed copies, and passages that many share."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(300))
    texts = [[word() for _ in range(rng.choice([1, 3, 5, 6, 12, 30, 80, 110, 125, 400]))] for _ in range(60)]
    passage = [word() for _ in range(60)]
    texts += [passage + [word() for _ in range(rng.choice([5, 14, 16, 18, 60]))] for _ in range(60)]
    for _ in range(260):
        copy = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, len(copy) // 60, len(copy) // 45])):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    base = [word() for _ in range(150)]  # one text with a few words changed, put in, left out or cut off in each copy
    for _ in range(160):
        copy = list(base)
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1, 1, 1, 2])] = rng.choice([[word()], [word()], []])
        texts.append(copy[rng.choice([0, 0, 0, rng.randrange(60)]):])
    keys = rng.sample(range(-50, 5000), len(texts))
    rows = [(k, rng.choice([" ", "\n", " \t"]).join(t).upper() if k % 2 else " ".join(t)) for k, t in zip(keys, texts, strict=True)]
    return [*rows, (9000, None), (9001, ""), (9002, " \n"), (9003, None)]


@pytest.mark.parametrize("rare", [32, 3])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, rare):
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    rows = made_up_rows()
    found = near_duplicate_groups(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_few_pairs_in_a_group_of_heavily_changed_copies(spark, monkeypatch):
    """Made-up copies with up to a third of the words changed: most are not alike, and few pairs are compared."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(700, " ".join(base))]
    for key in rng.sample(range(700), 400):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4, 8, 12, 20])):
            copy[at] = f"x{rng.randrange(400)}"
        rows.append((key, " ".join(copy)))
    compared = []
    verified = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, *more: compared.append(pairs.count()) or verified(pairs, *more))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)
    assert sum(compared) < 10 * len(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    order = rng.sample(range(300), 300)
    links = [*zip(order[:150], order[1:150]), *((order[150], x) for x in order[151:250]), (7, 7), (order[0], order[1])]
    nodes = {x for a, b in links for x in (a, b) if a != b}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert len(found) == len(nodes)


def test_refuses_percentages_that_could_miss_links(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError, match="percent"):
        near_duplicate_groups(documents, percent=50)
