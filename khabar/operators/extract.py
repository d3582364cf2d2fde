"""Rule-driven headline extraction from stored pages.

Pages are joined to their site's rule (home pages to the ``home`` rule,
category pages to the ``category`` rule), then each partition is parsed in
Arrow batches by the lenient HTML helper.  Filters and column pruning happen
before the Python stage, which Catalyst cannot see through.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khabar.functions import html as html_helper

# The helper module is shipped inside the task closure, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(html_helper)

RULE_COLUMNS = ["container", "title_selector", "title_source", "strip_title", "link_selector", "default_title"]
EXTRACTED = [T.StructField("pos", T.IntegerType()), T.StructField("title", T.StringType()),
             T.StructField("link", T.StringType())]


def ok_pages(pages: DataFrame) -> DataFrame:
    """Only responses with HTTP status exactly 200."""
    return pages.where(F.col("status") == 200)


def with_rules(pages: DataFrame, rules: DataFrame, page_kind: str) -> DataFrame:
    """Attach the site's rule of ``page_kind`` (home: no category; category: with one)."""
    kind_filter = F.col("category_id").isNull() if page_kind == "home" else F.col("category_id").isNotNull()
    chosen = rules.where(F.col("page_kind") == page_kind).select("site_id", *RULE_COLUMNS)
    return pages.where(kind_filter).join(chosen, "site_id")


def _extract_batches(passthrough: list):
    def run(batches):
        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in passthrough + ["html"] + RULE_COLUMNS}
            out = {name: [] for name in passthrough}
            out.update(pos=[], title=[], link=[])
            for i in range(batch.num_rows):
                rows = html_helper.extract(
                    cols["html"][i], cols["container"][i], cols["title_selector"][i], cols["title_source"][i],
                    bool(cols["strip_title"][i]), cols["link_selector"][i], cols["default_title"][i])
                for pos, title, link in rows:
                    for name in passthrough:
                        out[name].append(cols[name][i])
                    out["pos"].append(pos)
                    out["title"].append(title)
                    out["link"].append(link)
            yield out
    return run


def extract_headlines(pages_with_rules: DataFrame, keep: list | None = None) -> DataFrame:
    """One row per container match: ``keep`` columns, then ``pos``, ``title``, ``link``."""
    keep = keep or ["page_id"]
    fields = [pages_with_rules.schema[c] for c in keep]
    schema = T.StructType(fields + EXTRACTED)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    run = _extract_batches(keep)

    def to_arrow(batches):
        for out in run(batches):
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return pages_with_rules.select(*keep, "html", *RULE_COLUMNS).mapInArrow(to_arrow, schema)


def _arrow_type(dtype):
    mapping = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
               T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC"), T.DoubleType: pa.float64()}
    return mapping[type(dtype)]


def pages_of_layout(pages: DataFrame, rules: DataFrame, sites: DataFrame, layout: str | None,
                    page_kind: str = "home") -> DataFrame:
    """Status-200 pages of sites with ``layout`` (any layout when None) joined to their rule."""
    p = ok_pages(pages)
    if layout is not None:
        chosen = sites.where(F.col("layout") == layout).select("site_id")
        p = p.join(chosen, "site_id", "left_semi")
    return with_rules(p, rules, page_kind)


def containers_per_page(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per page: container matches, titled ones, and titled ones with a link."""
    titled = F.col("title").isNotNull() & (F.length("title") > 0)
    per_page = extracted.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("containers"),
        F.count_if(titled).cast("int").alias("titled"),
        F.count_if(titled & F.col("link").isNotNull()).cast("int").alias("linked"))
    return (pages.select("page_id", "site_id").join(per_page, "page_id", "left")
            .fillna(0, ["containers", "titled", "linked"]))
