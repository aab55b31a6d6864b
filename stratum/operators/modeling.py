"""Shaping and joining keyed tables into wide and dimensional tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.sizing import bounded_broadcast


def audit_stamp(df: DataFrame, name: str, ts: Column) -> DataFrame:
    """All columns plus ``name`` holding the build time ``ts`` on every row."""
    return df.withColumn(name, ts)


def column_select(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    return df.select(*columns)


def prefixed_rename(
    df: DataFrame, prefix: str, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Keep ``keep`` as they are and rename ``columns`` to ``<prefix>_<column>``."""
    return df.select(
        *[F.col(c) for c in keep],
        *[F.col(c).alias(f"{prefix}_{c}") for c in columns],
    )


def _joined(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    broadcast_max_rows: int | None,
) -> DataFrame:
    if broadcast_max_rows is not None:
        right = bounded_broadcast(right, broadcast_max_rows)
    return left.join(right, left[left_on] == right[right_on], "left")


def join_lookup(
    left: DataFrame,
    dimension: DataFrame,
    left_on: str,
    right_on: str,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Many-to-one left join. The dimension's key column is kept, so a dangling
    reference shows up as NULL instead of being copied from the left side.
    ``broadcast_max_rows`` broadcasts the dimension when a count proves it small.
    """
    return _joined(left, dimension, left_on, right_on, broadcast_max_rows)


def join_children(parent: DataFrame, child: DataFrame, parent_on: str, child_on: str) -> DataFrame:
    """One-to-many left join: a parent without children keeps one row."""
    return parent.join(child, parent[parent_on] == child[child_on], "left")


def join_fanout(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Many-to-many left join on a shared attribute: each left row repeats once
    per matching right row. With a bounded right side this is a broadcast join,
    so the left side is never shuffled on a low-cardinality, skewed key.
    """
    return _joined(left, right, left_on, right_on, broadcast_max_rows)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows equal on all of ``columns`` collapse to one."""
    return df.select(*columns).distinct()


def hot_keys(df: DataFrame, column: str, share: float = 0.01) -> list:
    """Values of ``column`` that may be on more than ``share`` of the rows.

    Spark's frequent-items sketch returns a superset of them, at most about
    ``1 / share`` values, so the list is small whatever the data size.
    """
    found = df.stat.freqItems([column], support=share).collect()[0][0]
    return [v for v in found if v is not None]


def salted_lookup(
    left: DataFrame,
    dimension: DataFrame,
    left_on: str,
    right_on: str,
    hot: Sequence,
    buckets: int = 32,
) -> DataFrame:
    """Many-to-one left join that spreads each hot key over ``buckets`` tasks.

    Left rows of a hot key get a salt from a hash of the row; the dimension's
    row for that key is copied once per salt. Every other key keeps salt 0, so
    the result equals ``join_lookup``; only the hot keys' work is split.
    """
    if not hot:
        return join_lookup(left, dimension, left_on, right_on)
    salt = "__salt"
    left_hot = F.col(left_on).isin(list(hot))
    salted_left = left.withColumn(
        salt,
        F.when(left_hot, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    copies = F.when(
        F.col(right_on).isin(list(hot)), F.sequence(F.lit(0), F.lit(buckets - 1))
    ).otherwise(F.array(F.lit(0)))
    salted_dim = dimension.select(*dimension.columns, F.explode(copies).alias("__dim_salt"))
    joined = salted_left.join(
        salted_dim,
        (salted_left[left_on] == salted_dim[right_on])
        & (salted_left[salt] == salted_dim["__dim_salt"]),
        "left",
    )
    return joined.drop(salt, "__dim_salt")
