"""Small frames built by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

DAY0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def day(n: int | None) -> datetime | None:
    """Day number n as a timestamp; None stays None."""
    return None if n is None else DAY0 + timedelta(days=n)


KV_SCHEMA = "k bigint, v string, updated_timestamp timestamp, synced_at timestamp"


def kv_runs(spark: SparkSession, runs: list[list[tuple]]) -> DataFrame:
    """Landed (key, value, cursor day) rows; list i is sync run i."""
    rows = []
    for i, run in enumerate(runs):
        for k, v, c in run:
            rows.append((k, v, day(c), day(1000 + i)))
    return spark.createDataFrame(rows, KV_SCHEMA)


def utc(value):
    """Collected timestamps are naive UTC; make them comparable to ``day()``."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def values(df: DataFrame, *cols: str) -> list[tuple]:
    rows = [tuple(utc(r[c]) for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, x) for x in t))
