"""Column-level helpers shared by the operators."""

from stratum.functions.columns import (
    FLOOR,
    SENTINEL,
    as_column,
    floor_timestamp,
    key_condition,
    sentinel_timestamp,
    version_id,
)

__all__ = [
    "FLOOR",
    "SENTINEL",
    "as_column",
    "floor_timestamp",
    "key_condition",
    "sentinel_timestamp",
    "version_id",
]
