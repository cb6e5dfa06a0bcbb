"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

FEED_TABLES = ("campaign_feed", "user_feed", "ad_event_feed", "known_advertisers", "known_interests",
               "stored_advertisers")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in values)


def spark_rows(df) -> Counter:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.sql(sql).fetchall())


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
