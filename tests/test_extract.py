"""Rule-driven extraction on hand-written pages, including broken markup."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from khabar.functions import html
from khabar.operators import extract as X

ATTR = ("div.lead-slot", "h3 a", "attr:title", False, "h3 a", None)
ANCHOR = ("div.slide-card", "h2.card-title a", "text", True, "h2.card-title a", None)
SPLIT = ("div.rail-slide", "div.rail-caption h1", "text", True, "a.story-link", None)
ARCHIVE = ("article.post-card", "h3", "text", False, None, "No title")


def one(rule, inner):
    return html.extract(f'<div class="wrap">{wrap(rule, inner)}</div>', *rule)


def wrap(rule, inner):
    tag, cls = rule[0].split(".")
    return f'<{tag} class="{cls}">{inner}</{tag}>'


def test_attribute_layout():
    assert one(ATTR, '<h3><a title=" A &amp; B " href="/1">x</a></h3>') == [(0, " A & B ", "/1")]
    assert one(ATTR, '<h3><a title="A">x</a><a title="B" href="/2">y</a></h3>') == [(0, "A", None)]
    assert one(ATTR, '<h3><a href="/3">text only</a></h3>') == [(0, None, "/3")]
    assert one(ATTR, '<h3><a title=" " href="/4"></a></h3>') == [(0, " ", "/4")]


def test_anchor_layout():
    assert one(ANCHOR, '<h2 class="big card-title"><a href="/5"> A <b>B</b> </a></h2>') == [(0, "A B", "/5")]
    assert one(ANCHOR, '<h2 class="card-title"><a href="/6"> </a></h2>') == [(0, "", "/6")]
    assert one(ANCHOR, '<h2 class="card-title"><a>A</a></h2>') == [(0, "A", None)]
    assert one(ANCHOR, "<h2>no class</h2>") == [(0, None, None)]


def test_split_layout():
    inner = '<a class="story-link" href="/7"></a><div class="rail-caption"><h1> A </h1></div>'
    assert one(SPLIT, inner) == [(0, "A", "/7")]
    assert one(SPLIT, '<div class="rail-caption"><h1>A</h1></div>') == [(0, "A", None)]


def test_archive_cards():
    assert one(ARCHIVE, "<h3> A </h3>") == [(0, " A ", None)]
    assert one(ARCHIVE, "<p>no heading</p>") == [(0, "No title", None)]


def test_nested_containers_unclosed_tags_and_scripts():
    page = ('<script>var t = "<div class=\\"slide-card\\"><h2 class=\\"card-title\\"><a>fake</a></h2></div></p>";'
            '</script><div class="slide-card x"><p>open<p>again'
            '<div class="slide-card"><h2 class="card-title"><a href="/in">Inner &quot;q&quot;</a></h2></div>'
            '</div><style>.slide-card{}</style>')
    rows = html.extract(page, *ANCHOR)
    assert rows == [(0, 'Inner "q"', "/in"), (1, 'Inner "q"', "/in")]
    assert html.extract("", *ANCHOR) == []
    assert html.extract(None, *ANCHOR) == []
    assert html.extract("<html><body><p>nothing</p>", *ANCHOR) == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(list('<>/="\' ab&;#hdiv.3![]-?') + ["<![", "<!", "]]>"] + ["<div class='lead-slot'>", "<h3>", "<a title='t'>",
                                                                 "</div>", "<script>", "&amp;"]),
                max_size=80).map("".join))
def test_extraction_never_raises(markup):
    for rule in (ATTR, ANCHOR, SPLIT, ARCHIVE):
        rows = html.extract(markup, *rule)
        assert [r[0] for r in rows] == list(range(len(rows)))


def test_spark_job_filters_status_and_kind(spark):
    pages = spark.createDataFrame([
        (1, 10, None, 200, '<div class="slide-card"><h2 class="card-title"><a href="/a">A</a></h2></div>'),
        (2, 10, None, 404, '<div class="slide-card"><h2 class="card-title"><a href="/b">B</a></h2></div>'),
        (3, 10, 7, 200, '<article class="post-card"><h3>C</h3></article>'),
        (4, 10, None, 200, None),
        (5, 10, None, 200, "<p>no container</p>"),
    ], "page_id long, site_id long, category_id long, status int, html string")
    rules = spark.createDataFrame([
        (10, "home") + ANCHOR, (10, "category") + ARCHIVE,
    ], "site_id long, page_kind string, container string, title_selector string, title_source string, "
       "strip_title boolean, link_selector string, default_title string")
    home = X.extract_headlines(X.with_rules(X.ok_pages(pages), rules, "home"))
    assert [tuple(r) for r in home.collect()] == [(1, 0, "A", "/a")]
    cat = X.extract_headlines(X.with_rules(X.ok_pages(pages), rules, "category"), keep=["page_id", "category_id"])
    assert [tuple(r) for r in cat.collect()] == [(3, 7, 0, "C", None)]
    yields = X.containers_per_page(X.with_rules(X.ok_pages(pages), rules, "home"), home)
    assert sorted(tuple(r) for r in yields.collect()) == [(1, 10, 1, 1, 1), (4, 10, 0, 0, 0), (5, 10, 0, 0, 0)]


def test_pages_stored_as_files(spark, scratch):
    import os

    from khabar.sources.pages import read_page_files

    # Made-up page bodies written as response files.
    os.makedirs(os.path.join(scratch, "site"))
    with open(os.path.join(scratch, "site", "home.html"), "wb") as f:
        f.write('<div class="slide-card"><h2 class="card-title"><a href="/x"> عنوان </a></h2></div>'.encode())
    with open(os.path.join(scratch, "site", "notes.txt"), "w") as f:
        f.write("not a page")
    pages = read_page_files(spark, scratch).withColumn("site_id", F.lit(10).cast("long")) \
        .withColumn("category_id", F.lit(None).cast("long"))
    rules = spark.createDataFrame([(10, "home") + ANCHOR],
                                  "site_id long, page_kind string, container string, title_selector string, "
                                  "title_source string, strip_title boolean, link_selector string, default_title string")
    rows = X.extract_headlines(X.with_rules(X.ok_pages(pages), rules, "home")).collect()
    assert [(r.pos, r.title, r.link) for r in rows] == [(0, "عنوان", "/x")]
