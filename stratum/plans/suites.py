"""The declared data checks of each layer of the retail warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.checks import (
    ERROR,
    WARN,
    FrameCheck,
    RowCheck,
    check_relationships,
    check_unique,
    duplicate_values,
    expression_failing,
    keys_missing,
    not_null_failing,
    range_failing,
    run_suite,
)

WIDE_IDS = ["order_id", "product_id", "employee_id", "store_id", "order_item_id", "customer_id"]


def _unique(table: str, column: str, severity: str = ERROR) -> FrameCheck:
    return FrameCheck(
        f"unique_{table}_{column}",
        table,
        lambda t: check_unique(t[table], column),
        severity,
    )


def _not_null(table: str, column: str, severity: str = ERROR) -> RowCheck:
    return RowCheck(f"not_null_{table}_{column}", table, lambda: not_null_failing(column), severity)


SILVER_CHECKS = [
    RowCheck(
        "expression_is_true_silver_products_price",
        "silver_products",
        lambda: expression_failing(F.col("price") >= 0),
    ),
    _not_null("silver_orders", "order_id"),
    _unique("silver_orders", "order_id"),
]

WIDE_CHECKS = [
    RowCheck("wide_keys_present", "wide_orders", lambda: keys_missing(WIDE_IDS), WARN),
    FrameCheck(
        "assert_employees_unique",
        "wide_orders",
        lambda t: duplicate_values(t["wide_orders"], "employee_id"),
        ERROR,
    ),
]

GOLD_CHECKS = [
    _unique("dim_customers", "customer_id"),
    _not_null("dim_customers", "customer_id"),
    _unique("dim_stores", "store_id"),
    _not_null("dim_stores", "store_id"),
    _unique("dim_products", "product_id"),
    _not_null("dim_products", "product_id"),
    _unique("dim_employees", "employee_id"),
    _not_null("dim_employees", "employee_id"),
    _not_null("dim_employees", "store_id"),
    _unique("fact_order_items", "order_item_id"),
    _not_null("fact_order_items", "order_item_id"),
    _not_null("fact_order_items", "order_id"),
    _not_null("fact_order_items", "product_id"),
    FrameCheck(
        "relationships_fact_order_items_product_id",
        "fact_order_items",
        lambda t: check_relationships(
            t["fact_order_items"], "product_id", t["dim_products"], "product_id"
        ),
    ),
    RowCheck(
        "accepted_range_fact_order_items_line_amount",
        "fact_order_items",
        lambda: range_failing("line_amount", min_value=0),
    ),
]


def silver_suite(tables: dict[str, DataFrame], severities: dict[str, str] | None = None) -> DataFrame:
    return run_suite(SILVER_CHECKS, tables, severities)


def wide_suite(tables: dict[str, DataFrame], severities: dict[str, str] | None = None) -> DataFrame:
    return run_suite(WIDE_CHECKS, tables, severities)


def gold_suite(tables: dict[str, DataFrame], severities: dict[str, str] | None = None) -> DataFrame:
    return run_suite(GOLD_CHECKS, tables, severities)
