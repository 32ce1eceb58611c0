"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "surgical_cases", "shop_orders", "shop_customers", "shop_order_items", "wholesale_orders",
    "order_channels", "customer_types", "crawl_pages", "stock_prices", "city_temperatures",
    "web_traffic",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> int:
    """Same column names and the same multiset of rows (doubles rounded). Returns row count."""
    names, ref = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in ref), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
