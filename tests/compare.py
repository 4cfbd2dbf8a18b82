"""Multiset comparison of Spark rows with DuckDB reference SQL over Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("claim_records", "claims_loaded", "policyholders", "policyholders_loaded", "claim_export_lines")


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def as_multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_matches_sql(rows, sql: str, folder: str):
    expected = as_multiset(duck(folder).execute(sql).fetchall())
    actual = as_multiset(rows)
    missing, extra = expected - actual, actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:2]}; extra {sum(extra.values())} e.g. {list(extra)[:2]}"
    )
