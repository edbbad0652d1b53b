"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["observations", "series_catalog", "api_responses", "listing_pages", "landed_files",
          "remote_files", "statements", "model_versions", "code_lists"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted([tuple(norm(v) for v in r) for r in df.collect()], key=_key)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return sorted([tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_key)
