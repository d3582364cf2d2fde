"""Decoding, quarantine, ids, encoding and lateness of broker records."""

from __future__ import annotations

import json
import re

import pytest

from khabar.operators import messages as M

# Made-up message values covering every decoding rule.
VALUES = [
    (0, b'{"title":"x"}', "x", None, False, None),
    (1, b'{"title":"x","z":1}', "x", None, False, None),
    (2, b'{"Title":"x"}', None, None, False, "no_title"),
    (3, b'{"title":5,"link":{"a":1}}', "5", '{"a":1}', False, None),
    (4, b"nope", None, None, True, "malformed"),
    (5, b'[{"title":"x"}]', None, None, True, "not_object"),
    (6, b"", None, None, False, "empty_value"),
    (7, None, None, None, False, "null_value"),
    (8, b'{"title": "\xd9\x84\xd8', None, None, True, "bad_encoding"),
    (9, b'{"title":"  "}', "  ", None, False, None),
    (10, b'{"title":""}', "", None, False, "no_title"),
    (11, b'{"title":null,"link":"/1"}', None, "/1", False, "no_title"),
    (12, b'{"title":"a\xffb"}', "a�b", None, False, None),
    (13, b'"text"', None, None, True, "not_object"),
    (14, b"  ", None, None, True, "malformed"),
    (15, b"null", None, None, True, "not_object"),
    (16, b"{}", None, None, False, "no_title"),
    (17, b' {"title": 7} ', "7", None, False, None),
]


@pytest.fixture()
def records(spark):
    rows = [("wadi", 0, off, None, v) for off, v, *_ in VALUES]
    return spark.createDataFrame(rows, "source string, partition int, offset long, ts timestamp, value binary")


def test_decode_rules(records):
    got = {r.offset: (r.title, r.link, r.corrupt) for r in M.decode_messages(records).collect()}
    for off, _, title, link, corrupt, _ in VALUES:
        assert got[off] == (title, link, corrupt), off


def test_quarantine_reasons_partition_the_keys(records):
    got = {r.offset: r.reason for r in records.select("offset", M.quarantine_reason().alias("reason")).collect()}
    for off, *_, reason in VALUES:
        assert got[off] == reason, off
    good, bad = M.split_quarantine(records)
    titled = {r.offset for r in M.keep_titled(M.decode_messages(records)).collect()}
    assert {r.offset for r in good.collect()} == titled
    assert titled.isdisjoint({r.offset for r in bad.collect()})


def test_ids_depend_only_on_the_key(spark):
    rows = [("wadi", 0, 1), ("wadi", 0, 1), ("wadi", 1, 0), ("wadi:0", 1, 1), ("sahel", 0, 1)]
    df = spark.createDataFrame(rows, "source string, partition int, offset long")
    ids = [r.uuid for r in M.assign_ids(df).collect()]
    shape = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    assert all(shape.match(i) for i in ids)
    assert ids[0] == ids[1]
    assert len(set(ids[1:])) == 4
    again = [r.uuid for r in M.assign_ids(df.repartition(3)).collect()]
    assert sorted(again) == sorted(ids)


def test_publish_round_trips_titles_and_null_links(spark):
    # Made-up headlines with Arabic text, quotes, white space and a missing link.
    rows = [("wadi", "عاجل: \"خبر\"  ", None), ("sahel", " tab\there ", "/a.html"), ("qamar", "x y", "")]
    df = spark.createDataFrame(rows, "source string, title string, link string")
    out = M.publish_frame(df).collect()
    for r, (src, title, link) in zip(out, rows):
        assert r.topic == src
        decoded = json.loads(bytes(r.value).decode("utf-8"))
        assert decoded == {"title": title, "link": link}
    back = M.decode_messages(M.publish_frame(df).select("value")).collect()
    assert [(r.title, r.link) for r in back] == [(t, lk) for _, t, lk in rows]


def test_late_records_match_a_sequential_scan(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    rows, base = [], dt.datetime(2025, 3, 1)
    for part in range(3):
        t = base
        for off in range(300):
            t = t + dt.timedelta(minutes=rnd.randint(1, 90))
            ts = t - dt.timedelta(hours=rnd.choice([0, 0, 0, 1, 3, 30])) if rnd.random() < 0.2 else t
            rows.append(("wadi", part, off, ts))
    df = spark.createDataFrame(rows, "source string, partition int, offset long, ts timestamp")
    got = {(r.partition, r.offset): r.lag_seconds for r in M.late_records(df, block_size=37).collect()}
    expected = {}
    for part in range(3):
        best = None
        for _, p, off, ts in sorted(r for r in rows if r[1] == part):
            if best is not None and (best - ts).total_seconds() > 7200:
                expected[(p, off)] = int((best - ts).total_seconds() // 1)
            best = ts if best is None else max(best, ts)
    assert got == expected
