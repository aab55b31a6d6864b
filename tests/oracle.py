"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

LANDING_TABLES = [
    "bronze_customers",
    "bronze_stores",
    "bronze_products",
    "bronze_employees",
    "bronze_orders",
    "bronze_order_items",
]


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = Path(landing_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), normalized(rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in sql: {only_right}"
