"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = ("partner_feed", "affiliate_feed", "rebate_feed", "feed_batches")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_canon(x) for x in v.tolist())
    return v


def canonical(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duck(data_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = canonical(tuple(r) for r in spark_df.collect())
    want = canonical(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in DuckDB: {missing}")
