"""Helpers that compare a DataFrame with DuckDB SQL over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING_TABLES = ("invoice_lines", "country_regions", "landing_files", "workbook_files")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, oracle_rows, limit: int = 5) -> str:
    a, b = normalised(spark_rows), normalised(oracle_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_oracle = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} oracle rows\n"
            f"  only in spark: {only_spark}\n  only in oracle: {only_oracle}")


def in_order(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]
