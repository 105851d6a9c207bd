"""Compare a Spark DataFrame with a DuckDB query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "bronze_trends", "interest_responses", "related_responses", "region_breakdowns",
    "trend_snapshot_files", "taxonomy_exports", "daily_trend_lists", "realtime_stories",
    "keyword_catalog", "companies", "countries",
)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(df, con, sql, columns=None, limit=5):
    """Return a short description of the differences, or '' when equal."""
    columns = list(columns or df.columns)
    a, b = spark_rows(df, columns), duck_rows(con, sql, columns)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (
        f"spark {len(a)} rows, sql {len(b)} rows\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
