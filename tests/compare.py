"""Comparing a Spark result with rows computed another way (DuckDB SQL or Python)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["news_sites", "page_rules", "categories", "stop_words", "web_pages", "headline_messages",
          "topic_corpus", "feed_documents"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every stored table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime(), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits=9):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def spark_rows(df, columns=None, digits=9):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns, digits)


def sql_rows(con, sql, columns=None, digits=9):
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(records, columns or names, digits)


def assert_same_rows(got, expected, label=""):
    if got == expected:
        return
    missing = [r for r in expected if r not in got][:3]
    extra = [r for r in got if r not in expected][:3]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected; "
                         f"missing {missing!r}; unexpected {extra!r}")
