"""Ad hoc inspection: counts, duplicate keys, lookups and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.checks import duplicate_values


def row_count(df: DataFrame, predicate: Column | None = None, name: str = "rows") -> DataFrame:
    """One row holding the number of rows (matching ``predicate`` if given)."""
    if predicate is not None:
        return df.agg(F.count_if(predicate).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Keys on more than one row, with counts; NULL forms a group of its own."""
    return duplicate_values(df, key, count_name)


def count_per_key(df: DataFrame, key: str, column: str, name: str = "n") -> DataFrame:
    """Per key, the number of non-NULL ``column`` values (0 for none)."""
    return df.groupBy(key).agg(F.count(column).alias(name))


def active_filter(df: DataFrame, flag: str = "is_active", value: str = "Y") -> DataFrame:
    """Rows flagged active; the comparison is exact, so 'y' and NULL are not."""
    return df.where(F.col(flag) == F.lit(value))


def key_lookup(df: DataFrame, column: str, value: object) -> DataFrame:
    """All rows with ``column`` equal to ``value`` (a literal or a scalar Column)."""
    target = value if isinstance(value, Column) else F.lit(value)
    return df.where(F.col(column) == target)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of ``df``; the caller sorts first when it needs fixed rows."""
    return df.limit(n)
