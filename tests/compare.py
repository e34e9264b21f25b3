"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "raw_customers", "raw_items", "raw_orders", "raw_products", "raw_stores", "raw_supplies", "raw_tweets",
    "order_feed", "customer_profiles", "profile_changes",
]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=key)


def compare(df, sql: str, root: str):
    """Return (spark rows, duckdb rows) normalized, in the Spark column order."""
    d_cols, d_rows = duckdb_rows(sql, root)
    s_cols = df.columns
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    s_rows = [tuple(r) for r in df.collect()]
    return normalized(s_cols, s_rows, s_cols), normalized(d_cols, d_rows, s_cols)
