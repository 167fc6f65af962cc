"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["students", "parents", "teachers", "class_sections", "assessments", "upload_files", "api_requests", "grid_snapshots", "feed_rows"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(got_rows, want_rows, label=""):
    g, w = bag(got_rows), bag(want_rows)
    if g != w:
        only_g = list((g - w).items())[:5]
        only_w = list((w - g).items())[:5]
        raise AssertionError(f"{label}: {sum(g.values())} vs {sum(w.values())} rows\n only got: {only_g}\n only want: {only_w}")


def collect(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = f"{tables_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con.sql(sql).fetchall()
