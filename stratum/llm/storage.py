"""Intermediate tables in the shared checkpoint folder.

Operators with several steps write each step's result once, so that a lost
executor costs at most one step and no step is computed twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import work_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows of at most about 50 bytes; a broadcast of this many takes some 50 MB.
BROADCAST_ROWS = 1_000_000


@contextmanager
def _released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files as soon as the query has ended."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and reread it."""
    spark = df.sparkSession
    path = work_root(spark, name)
    with _released_shuffles(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a stored table of narrow rows, but only up to ``max_rows``.

    A larger table is returned without the hint and joins by a shuffle.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
