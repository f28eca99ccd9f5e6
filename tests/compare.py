"""Comparing a Spark result with equivalent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "feed_offers", "stored_offers", "companies", "leads", "deliveries", "registry_responses", "spend_log",
    "crm_orgs", "crm_deals", "listing_jobs", "listing_employers", "listing_phones",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"spark only: {only_s}\nduckdb only: {only_d}\n({sum(s.values())} vs {sum(d.values())} rows)"
