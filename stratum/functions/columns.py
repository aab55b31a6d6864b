"""Column expressions used across the pipeline."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mark used when a table holds no cursor yet: every real cursor is newer.
FLOOR = datetime(1900, 1, 1, tzinfo=timezone.utc)
# valid_to of an open history version.
SENTINEL = datetime(9999, 12, 31, tzinfo=timezone.utc)

# Timestamp layout hashed into version ids; UTC session time zone assumed.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_column(value: object) -> Column:
    """A timestamp-valued Column from a Column, an aware datetime or a string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def floor_timestamp() -> Column:
    return as_column(FLOOR)


def sentinel_timestamp() -> Column:
    return as_column(SENTINEL)


def key_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality on ``keys``; it still plans as an equi-join."""
    return reduce(
        lambda acc, c: acc & c,
        [left[k].eqNullSafe(right[k]) for k in keys],
    )


def version_id(key: str, cursor: str) -> Column:
    """Hash identifying one history version of a key: md5 of key and cursor."""
    return F.md5(
        F.concat_ws(
            "|",
            F.col(key).cast("string"),
            F.coalesce(F.date_format(F.col(cursor), TS_FORMAT), F.lit("")),
        )
    )
