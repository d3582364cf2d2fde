"""Revisits against a search through the captures of each page."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from khabar.llm.revisits import canonical_url, resolve_revisits

#: Headers of a not-modified answer that leave the stored ones alone.
LEFT_ALONE = {"content-type", "content-length", "connection", "proxy-authenticate", "keep-alive"}

SCHEMA = "record_id long, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, page string"


def expected(rows):
    out = {}
    for key, kind, page, at, _, headers, _ in rows:
        if kind != "revisit":
            continue
        own = {k.lower(): v for k, v in (headers or {}).items()}
        earlier = [x for x in rows if x[1] == "response" and x[4] == 200 and page and at and x[2] == page and x[3] and (x[3], x[0]) < (at, key)]
        if not earlier:
            out[key] = (None, "missing", own)
            continue
        best = max(earlier, key=lambda x: (x[3], x[0]))
        stored = {k.lower(): v for k, v in (best[5] or {}).items()}
        same = next((own[n] == stored[n] for n in ("etag", "last-modified") if n in own and n in stored), True)
        merged = stored | {k: v for k, v in own.items() if k not in LEFT_ALONE | set(own.get("connection", "").lower().split(", "))}
        out[key] = (best[0], "resolved" if same else "changed", merged if same else own)
    return out


def test_matches_search(spark):
    rng = random.Random(4)
    rows = []
    for key in rng.sample(range(9999), 700):
        headers = {n: rng.choice("ab") for n in rng.sample(
            ["ETag", "Last-Modified", "Content-Type", "Content-Length", "Date", "Vary", "Proxy-Authenticate", "Keep-Alive"], 4)}
        if rng.random() < 0.3:
            headers["Connection"] = rng.choice(["close", "Date, close"])
        rows.append((key, rng.choice(["response", "revisit", "revisit", "request"]), rng.choice(["a.example/x", "b.example/", "c", None]),
                     rng.choice([None, *[datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(900))] * 9]), rng.choice([200, 200, 404]),
                     rng.choice([headers, headers, None]), "clash"))
    found = resolve_revisits(spark.createDataFrame(rows + rows[::7], SCHEMA)).collect()
    assert len(found) == len(expected(rows))
    assert {r.record_id: (r.response_id, r.outcome, r.headers) for r in found} == expected(rows)
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_url(spark):
    same = ["http://www.Example.com:80/a/", "https://example.com/a#top", "https://example.com/a?utm_source=x&ref=y", "HTTPS://u@example.com/a?"]
    other = ["https://example.com/a?b=2&a=1", "https://example.com/A", "mailto:x", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(same + other)], "i int, x string")
    assert [r[0] for r in rows.orderBy("i").select(canonical_url(F.col("x"))).collect()] == [
        *["example.com/a"] * 4, "example.com/a?a=1&b=2", "example.com/A", "mailto:x", None]
