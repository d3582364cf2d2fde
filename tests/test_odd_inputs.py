"""Inputs that are valid but rare, or nearly valid.  All are made up for the tests."""

from __future__ import annotations

import pytest

from khabar.functions import html
from khabar.operators import messages
from khabar.plans import message_jobs
from khabar.sinks.files import export_csv, read_csv

VALUES = {
    '{"title":"a"} junk': (None, True, "malformed"), '{"title":"a"}{"title":"b"}': (None, True, "malformed"),
    '{"title":"a"},"x":1': (None, True, "malformed"), '{"title":"a"},"_end_of_text":1} junk': (None, True, "malformed"),
    '{"title":"a"}] junk': (None, True, "malformed"), '{"title":"a"},{"title":"b"}': (None, True, "malformed"),
    '"{\\"title\\":1}"': (None, True, "not_object"), "null": (None, True, "not_object"), '{"title":"a"}, ': (None, True, "malformed"),
    "{'title':'a'}": (None, True, "malformed"), '{"title":NaN}': (None, True, "malformed"), '{"title":"a"}}': (None, True, "malformed"),
    '{"x":1,"x":2}': (None, False, "no_title"), "[1]": (None, True, "not_object"), '"s"': (None, True, "not_object"),
    ' {"title":"a"} ': ("a", False, None), "": (None, False, "empty_value"), "  ": (None, True, "malformed"),
}


def test_only_whole_json_objects_are_headlines(spark):
    rows = spark.createDataFrame([(x, bytearray(x.encode())) for x in VALUES], "text string, value binary")
    found = messages.decode_messages(rows.withColumn("reason", messages.quarantine_reason())).collect()
    assert {r.text: (r.title, r.corrupt, r.reason) for r in found} == VALUES


@pytest.mark.parametrize(("job", "values"), [
    (message_jobs.quarantine_bad_messages, ['{"title":"a"}']), (message_jobs.publish_headline_messages, ["no json"]),
    (message_jobs.publish_headline_messages, ['{"title":"a"}'])])
def test_outputs_keep_their_types(spark, scratch, job, values):
    log = [("007", 0, i, bytearray(x.encode())) for i, x in enumerate(values)]
    (spark.createDataFrame(log, "topic string, partition int, offset long, value binary")
     .selectExpr("*", "timestamp'2025-03-01' AS timestamp").write.parquet(scratch + "/headline_messages.parquet"))
    rows = job(spark, scratch).collect()
    titled = job is message_jobs.publish_headline_messages and values[0][0] == "{"
    assert [r.source for r in rows] == ["007"] * titled


def test_unknown_sections_of_a_page_are_passed_over():
    page = "<![foo[bar]]><div class='c'><h3><a href='/x'>T</a></h3></div><![x"
    assert html.extract(page, "div.c", "h3", "text", True, "a", None) == [(0, "T", "/x")]


def test_csv_tells_null_from_its_marker(spark, scratch):
    values = [None, "", "\\N", "\\\\N", "N", "\\", 'a "b"\n,c', " x ", "\\N\n"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, x string")
    export_csv(rows, scratch + "/c")
    assert [r.x for r in read_csv(spark, scratch + "/c", rows.schema).orderBy("i").collect()] == values
