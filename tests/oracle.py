"""Comparing a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLES = ["user_visit_action", "user_info", "product_info", "city_info", "ad_click_log",
          "ad_blacklist", "ad_user_click_count", "ad_stat", "ad_province_top3", "ad_click_trend"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql, name=""):
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert sum(want.values()) > 0, f"{name}: the SQL selects no rows"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
        f"missing {list(missing.items())[:5]}; unexpected {list(extra.items())[:5]}")
