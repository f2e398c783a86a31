"""Compare a Spark job with its DuckDB reference SQL as bags of normalized rows."""
from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["listings", "nutrition_facts", "offers", "registry", "brand_directory", "product_pages", "crawl_queue"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, data_dir: str):
    """Assert the Spark DataFrame and the SQL return the same columns and the same bag of rows."""
    cols, drows = duck_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    srows = df.collect()
    a = Counter(norm(tuple(r)) for r in srows)
    b = Counter(norm(tuple(r)) for r in drows)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"{len(srows)} vs {len(drows)} rows; spark-only {only_spark}; sql-only {only_sql}"
