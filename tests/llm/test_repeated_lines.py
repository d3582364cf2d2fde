"""Repeated lines against a plain search."""

from __future__ import annotations

import random

from khabar.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows):
    holders = {}
    for doc, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(line, set()).add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(3)
    pool = [("É" if i % 2 else "x") * rng.choice([38, 39, 40, 41, 90]) + f"{i % 7}" for i in range(30)]
    rows = []
    for doc in range(60):
        lines = [rng.choice(["", " ", "\t\x0b", " "]) + rng.choice([x, x.upper().replace("É", "É"), x]) + rng.choice(["", " \r", " "])
                 for x in rng.choices(pool, k=rng.randrange(12))]
        rows.append((doc, "\n".join(lines + [""] * rng.randrange(3))))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, (pool[4] + "\n") * 3000)]
    found = drop_repeated_lines(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_lines int"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected(rows)
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_are_one_document(spark):
    line = "x" * 40
    rows = [(1, line)] * 4 + [(2, line)] + [(None, line)] * 9
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == 14 and found.where("n_dropped > 0").count() == 0
    more = rows + [(i, line) for i in (3, 4, 5)]
    found = drop_repeated_lines(spark.createDataFrame(more, "doc_id long, text string")).where("n_dropped > 0").collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 1, 1, 2, 3, 4]
