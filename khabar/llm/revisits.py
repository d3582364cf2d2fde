"""Not-modified revisits of a web archive, resolved to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body and stay as they were when a not-modified answer updates the rest.
KEPT_HEADERS = ["content-encoding", "content-length", "content-range", "content-type"]

#: Headers of one connection or one proxy, which say nothing about the stored response (RFC 9110, 7.6.1, and RFC 9111, 3.1).
CONNECTION_HEADERS = ["connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
                      "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]

#: Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[^=]*|fbclid|gclid|ref)(=|$)"

#: Captures of one page within so many seconds are put in order together.
SPAN_SECONDS = 3_600


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Host in lower case without ``www.`` and default port, path without a
    slash at its end, query without tracking parameters and in order; no
    scheme and no fragment.  Text that is no web address stays as it is.
    """
    part = lambda n: F.regexp_extract(url, r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", n)
    host = F.regexp_replace(F.regexp_replace(F.lower(part(1)), r":(80|443)?$", ""), r"^www\.", "")
    query = F.array_join(F.array_sort(F.filter(F.split(part(3), "&"), lambda x: (x != "") & ~x.rlike(TRACKING))), "&")
    return F.when(part(1) == "", url).otherwise(
        F.concat(host, F.regexp_replace(part(2), "/+$", ""), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def _lower_names(headers: str) -> Column:
    """Headers by lower-case name; of repeated names the last counts, and null counts as none."""
    entries = F.transform(F.map_entries(headers), lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    last = F.filter(entries, lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda y: y["key"] == x["key"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_entries(F.array().cast("array<struct<key: string, value: string>>")))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified revisit with the full response it stands for.

    ``captures`` has record_id (long), record_type (``response`` or
    ``revisit``), url, captured_at (timestamp), status (int) and headers (map
    of strings); other columns are ignored.  A revisit goes with the latest
    response of status 200 to the same canonical address that is earlier (at
    the same time: has a smaller record_id).  Returns record_id, page
    (canonical address), response_id, outcome and headers:

    * ``resolved``: the response's headers, updated by the revisit's but for
      those that describe the body or belong to its connection, also by being
      named in its ``Connection`` header;
    * ``changed``: both have an ETag, or else a Last-Modified, and they
      differ, so the response is not what the server confirmed;
    * ``missing``: there is no earlier response; response_id is null.

    Unless resolved, headers are the revisit's own.  Captures without address
    or time are never matched.  Rows with one record_id are one record.  An
    empty table gives no rows.

    Captures of a page are ordered within an hour; what an hour starts from is
    carried over from the hours before, so a page that is fetched all the time
    is spread over many tasks.
    """
    order = F.struct("captured_at", "record_id")
    is_response = (F.col("record_type") == "response") & (F.col("status") == 200)
    rows = (captures.where(is_response | (F.col("record_type") == "revisit"))
            .select("record_id", "record_type", "captured_at", canonical_url(F.col("url")).alias("page"), _lower_names("headers").alias("headers"))
            .withColumn("hour", F.floor(F.unix_seconds("captured_at") / SPAN_SECONDS))
            .withColumn("response", F.when(F.col("record_type") == "response", F.struct("captured_at", "record_id"))))
    dated = rows.where(F.col("page").isNotNull() & F.col("captured_at").isNotNull())
    by_hour = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dated.groupBy("page", "hour").agg(F.max("response").alias("latest"))
               .withColumn("carried", F.max("latest").over(by_hour)).select("page", "hour", "carried"))
    within = Window.partitionBy("page", "hour").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    slim = dated.select("record_id", "record_type", "captured_at", "page", "hour", "response")
    found = (slim.withColumn("latest", F.max("response").over(within)).where("record_type = 'revisit'")
             .join(carried, ["page", "hour"]).select("record_id", F.coalesce("latest", "carried")["record_id"].alias("response_id"))
             .dropDuplicates(["record_id"]))
    stored = rows.where("record_type = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored")).dropDuplicates(["response_id"])
    revisits = rows.where("record_type = 'revisit'").select("record_id", "page", "headers").dropDuplicates(["record_id"])
    differs = lambda name: F.col("headers")[name] != F.col("stored")[name]
    tag = lambda name: F.regexp_replace(F.col(name)["etag"], "^W/", "")
    changed = F.coalesce(tag("headers") != tag("stored"), differs("last-modified"), F.lit(False))
    named = F.split(F.lower(F.coalesce(F.col("headers")["connection"], F.lit(""))), r"[ \t]*,[ \t]*")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS + CONNECTION_HEADERS) & ~F.array_contains(named, name))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    return (revisits.join(found, "record_id", "left").join(stored, "response_id", "left")
            .withColumn("outcome", F.when(F.col("response_id").isNull(), "missing").when(changed, "changed").otherwise("resolved"))
            .select("record_id", "page", "response_id", "outcome",
                    F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers")))
