"""Data checks: each returns its failing rows and passes when there are none.

Single checks (``check_*``) return the failing rows or values, for
inspection. ``run_suite`` counts many checks at once: all row-level checks of
one table are fused into a single aggregation over one scan, and the report
holds one row per check with its failure count and status.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.columns import as_column

ERROR = "error"
WARN = "warn"
PASS = "pass"

REPORT_COLUMNS = ["check_name", "table_name", "severity", "failures", "status"]


# -- single checks -------------------------------------------------------------


def not_null_failing(column: str) -> Column:
    return F.col(column).isNull()


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(not_null_failing(column))


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_values(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Values of ``column`` on more than one row; NULL forms a group of its own."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field_name: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field_name``."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()
    )
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )


def range_failing(column: str, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """True where ``column`` lies outside the bounds; NULL values pass."""
    c = F.col(column)
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        outside = outside | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return F.coalesce(outside, F.lit(False))


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    return df.where(range_failing(column, min_value, max_value, inclusive))


def expression_failing(predicate: str | Column) -> Column:
    """True where the predicate is false; a NULL predicate passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(~pred, F.lit(False))


def check_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    return df.where(expression_failing(predicate))


def keys_missing(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def check_keys_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL, with those columns."""
    return df.where(keys_missing(columns)).select(*columns)


def check_custom_query(df: DataFrame, query: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return query(df)


def check_freshness(
    tables: dict[str, DataFrame],
    column: str,
    now: object,
    warn_after: timedelta | None = None,
    error_after: timedelta | None = None,
) -> DataFrame | None:
    """Age of each table's newest ``column`` value graded pass, warn or error.

    Returns ``None`` (the check is skipped) when no threshold is given.
    """
    if warn_after is None and error_after is None:
        return None
    now_col = as_column(now)
    frames = [
        df.agg(F.max(column).alias("newest")).select(F.lit(name).alias("table_name"), "newest")
        for name, df in tables.items()
    ]
    newest = reduce(DataFrame.unionByName, frames)
    age_us = F.unix_micros(now_col) - F.unix_micros(F.col("newest"))
    status = F.when(F.col("newest").isNull(), F.lit(ERROR))
    if error_after is not None:
        status = status.when(age_us > F.lit(_micros(error_after)), F.lit(ERROR))
    if warn_after is not None:
        status = status.when(age_us > F.lit(_micros(warn_after)), F.lit(WARN))
    status = status.otherwise(F.lit(PASS))
    return newest.select(
        "table_name",
        "newest",
        F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
        status.alias("status"),
    )


def _micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


# -- suites ----------------------------------------------------------------------


@dataclass(frozen=True)
class RowCheck:
    """A check whose failures are the rows of ``table`` matching ``failing``."""

    name: str
    table: str
    failing: Callable[[], Column]
    severity: str = ERROR


@dataclass(frozen=True)
class FrameCheck:
    """A check whose failures are the rows of a frame built from the tables."""

    name: str
    table: str
    failures: Callable[[dict[str, DataFrame]], DataFrame]
    severity: str = ERROR
    tables: tuple[str, ...] = field(default_factory=tuple)


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit(PASS)).otherwise(severity)


def run_suite(
    checks: Sequence[RowCheck | FrameCheck],
    tables: dict[str, DataFrame],
    severities: dict[str, str] | None = None,
) -> DataFrame:
    """One report row per check: check_name, table_name, severity, failures, status.

    ``severities`` replaces the declared severity of the checks it names.
    """
    checks = [replace(c, severity=(severities or {}).get(c.name, c.severity)) for c in checks]
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowCheck]] = {}
    for check in checks:
        if isinstance(check, RowCheck):
            by_table.setdefault(check.table, []).append(check)
    for table, row_checks in by_table.items():
        counts = tables[table].agg(
            *[
                F.count_if(c.failing()).alias(f"__c{i}")
                for i, c in enumerate(row_checks)
            ]
        )
        entries = ", ".join(
            f"'{c.name}', '{c.severity}', __c{i}" for i, c in enumerate(row_checks)
        )
        parts.append(
            counts.selectExpr(
                f"stack({len(row_checks)}, {entries}) as (check_name, severity, failures)"
            ).select(
                "check_name",
                F.lit(table).alias("table_name"),
                "severity",
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    for check in checks:
        if isinstance(check, FrameCheck):
            parts.append(
                check.failures(tables)
                .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                .select(
                    F.lit(check.name).alias("check_name"),
                    F.lit(check.table).alias("table_name"),
                    F.lit(check.severity).alias("severity"),
                    "failures",
                )
            )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        *REPORT_COLUMNS[:4], _status(F.col("failures"), F.col("severity")).alias("status")
    )


def has_errors(report_rows: Sequence) -> bool:
    """True when a collected report holds a row with status 'error'."""
    return any(r["status"] == ERROR for r in report_rows)
