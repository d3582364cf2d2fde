"""Extraction on the stored pages agrees with an independent regex scan."""

from __future__ import annotations

import html as htmllib
import re

from pyspark.sql import functions as F

from khabar.plans import page_jobs
from khabar.sources.tables import read_table
from tests.conftest import data_dir


def _containers(page: str, selector: str) -> int:
    tag, cls = selector.split(".")
    body = re.sub(r"<(script|style)\b.*?</\1\s*>", "", page, flags=re.S | re.I)
    opens = re.findall(rf"<{tag}\b([^>]*)>", body, flags=re.I)
    count = 0
    for attrs in opens:
        m = re.search(r"""class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", attrs)
        if m and cls in (m.group(1) or m.group(2) or m.group(3) or "").split():
            count += 1
    return count


def test_container_counts_match_regex_scan(spark):
    folder = data_dir("sf0.01")
    yields = {r.page_id: r.containers for r in page_jobs.extraction_yield_per_page(spark, folder).collect()}
    rules = {r.site_id: r.container for r in read_table(spark, folder, "page_rules")
             .where("page_kind = 'home'").collect()}
    pages = (read_table(spark, folder, "web_pages").where("status = 200 AND category_id IS NULL")
             .select("page_id", "site_id", "html").collect())
    assert pages
    for p in pages:
        expected = _containers(p.html, rules[p.site_id]) if p.html else 0
        assert yields[p.page_id] == expected, p.page_id


def test_attribute_titles_come_from_title_attributes(spark):
    folder = data_dir("sf0.01")
    rows = page_jobs.extract_attribute_headlines(spark, folder).where(F.col("title").isNotNull())
    pages = {r.page_id: r.html for r in read_table(spark, folder, "web_pages").select("page_id", "html").collect()}
    checked = 0
    for r in rows.collect():
        values = {htmllib.unescape(v) for v in re.findall(r'title="([^"]*)"', pages[r.page_id])}
        assert r.title in values
        checked += 1
    assert checked > 0


def test_text_titles_are_page_text(spark):
    folder = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in read_table(spark, folder, "web_pages").select("page_id", "html").collect()}
    for job in (page_jobs.extract_anchor_headlines, page_jobs.extract_split_headlines):
        for r in job(spark, folder).where("title IS NOT NULL AND title <> ''").collect():
            text = htmllib.unescape(re.sub(r"<[^>]+>", "", pages[r.page_id]))
            assert r.title in text
            assert r.title == r.title.strip()


def test_ingested_values_decode_to_their_headline(spark):
    from khabar.operators.messages import decode_messages

    rows = page_jobs.ingest_site_headlines(spark, data_dir("sf0.01"))
    decoded = decode_messages(rows.select("page_id", "pos", "title", "link", "value")
                              .withColumnRenamed("title", "t").withColumnRenamed("link", "l"))
    assert decoded.where("corrupt OR NOT (title <=> t) OR NOT (link <=> l)").count() == 0
    assert rows.where("title IS NULL OR length(title) = 0").count() == 0
    yields = page_jobs.extraction_yield_per_page(spark, data_dir("sf0.01"))
    assert rows.count() == yields.agg(F.sum("titled")).first()[0]


def test_harvest_caps_each_category_in_crawl_order(spark):
    from pyspark.sql import Window

    folder = data_dir("sf0.01")
    harvested = page_jobs.harvest_labelled_corpus(spark, folder)
    everything = page_jobs.extract_archive_titles(spark, folder)
    caps = {r.category_id: r.row_cap for r in read_table(spark, folder, "categories").collect()}
    counts = {r.category_id: r["count"] for r in harvested.groupBy("category_id").count().collect()}
    totals = {r.category_id: r["count"] for r in everything.groupBy("category_id").count().collect()}
    for cat, n in totals.items():
        assert counts.get(cat, 0) == min(n, caps[cat])
    pages = read_table(spark, folder, "web_pages").select("page_id", "fetched_at")
    order = Window.partitionBy("category_id").orderBy("fetched_at", "page_id", "pos")
    expected = (everything.join(pages, "page_id").withColumn("r", F.row_number().over(order))
                .join(spark.createDataFrame(list(caps.items()), "category_id long, cap int"), "category_id")
                .where("r <= cap").select("page_id", "pos"))
    assert expected.exceptAll(harvested.select("page_id", "pos")).count() == 0
    assert harvested.where("title IS NULL").count() == 0


def test_layout_breakage_matches_page_yields(spark):
    import statistics

    folder = data_dir("sf0.01")
    got = {(r.site_id, r.day): (r.pages, r.broken_pages) for r in
           page_jobs.layout_breakage_by_site_day(spark, folder).collect()}
    yields = page_jobs.extraction_yield_per_page(spark, folder).join(
        read_table(spark, folder, "web_pages").select("page_id", F.to_date("fetched_at").alias("day")), "page_id")
    rows = yields.collect()
    medians = {}
    for site in {r.site_id for r in rows}:
        values = sorted(r.containers for r in rows if r.site_id == site)
        medians[site] = values[(len(values) - 1) // 2] if len(values) % 2 else statistics.median_low(values)
    expected = {}
    for r in rows:
        pages, broken = expected.get((r.site_id, r.day), (0, 0))
        expected[(r.site_id, r.day)] = (pages + 1, broken + (r.containers < 0.5 * medians[r.site_id]))
    assert got == expected
