"""Helpers that compare Spark results with DuckDB results as plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("dump_files", "saved_pages", "page_layouts", "link_lines", "offer_store")


def canon(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted(((canon(k), canon(v)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return [tuple(canon(v) for v in row) for row in con.sql(sql).fetchall()]


def same_multiset(a, b) -> bool:
    return Counter(a) == Counter(b)


def diff(a, b, limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    return {"only_spark": list((ca - cb).elements())[:limit], "only_duck": list((cb - ca).elements())[:limit]}
