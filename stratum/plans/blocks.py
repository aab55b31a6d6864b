"""The pipeline's building blocks, each run on its own over a landing folder.

Every function takes (spark, landing_dir) and applies one operator to the
retail tables, so a single step can be inspected or timed without the rest of
the refresh. Sync runs before ``SPLIT`` play the part of "yesterday's" state
where an operator needs a previous table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import as_column
from stratum.operators import explore, history, incremental, modeling
from stratum.plans.retail import Warehouse, silver_table
from stratum.schemas import CURSOR, CUSTOMERS, EMPLOYEES, ORDER_ITEMS, ORDERS, RUN, STORES
from stratum.session import work_root
from stratum.sources.store import TableStore

# Runs before this moment form the previous state of the two-step examples.
SPLIT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _before(df: DataFrame) -> DataFrame:
    return df.where(F.col(RUN) < as_column(SPLIT))


def _from(df: DataFrame) -> DataFrame:
    return df.where(F.col(RUN) >= as_column(SPLIT))


def source_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed orders, read by name with their declared schema."""
    return Warehouse(spark, landing_dir).landed(ORDERS)


def table_rebuild(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """The store dimension written as a new version of its table and read back."""
    wh = Warehouse(spark, landing_dir)
    store = TableStore(spark, root or work_root(spark, "rebuild"))
    commit = store.write("dim_stores", wh.dim(STORES), note="rebuild")
    return store.read("dim_stores", commit.version)


def incremental_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders silver as of the split, then every later landed row as one batch.

    Unlike the run-by-run replay, the later rows form a single batch: one mark
    (the previous table's), and the newest row per key among them wins.
    """
    wh = Warehouse(spark, landing_dir)
    landed = wh.landed(ORDERS)
    previous = silver_table(_before(landed), ORDERS)
    return incremental.apply_batch(previous, _from(landed), ORDERS.key, wh.build_ts(ORDERS))


def audit_stamp(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed stores with the build time appended as processed_at."""
    wh = Warehouse(spark, landing_dir)
    return modeling.audit_stamp(wh.landed(STORES), "processed_at", wh.build_ts(STORES))


def column_select(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The order measures of silver orders: a fixed column list."""
    silver = Warehouse(spark, landing_dir).silver(ORDERS)
    return modeling.column_select(silver, ["order_id", "customer_id", "store_id", "total_amount"])


def prefixed_rename(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver customers with their attributes prefixed, ready to join to orders."""
    silver = Warehouse(spark, landing_dir).silver(CUSTOMERS)
    return modeling.prefixed_rename(
        silver,
        "customer",
        ["first_name", "last_name", "email", "city", "created_timestamp", CURSOR, "is_active"],
        keep=["customer_id"],
    )


def incremental_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed orders newer than the mark of the orders silver as of the split."""
    landed = Warehouse(spark, landing_dir).landed(ORDERS)
    target = silver_table(_before(landed), ORDERS)
    return incremental.incremental_filter(landed, target)


def active_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders flagged active ('Y' exactly)."""
    return explore.active_filter(Warehouse(spark, landing_dir).silver(ORDERS))


def join_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders with their customer looked up; a missing one gives NULLs."""
    wh = Warehouse(spark, landing_dir)
    orders = wh.silver(ORDERS).select(
        "order_id", F.col("customer_id").alias("order_customer_id"), "total_amount"
    )
    customers = wh.silver(CUSTOMERS).select("customer_id", "first_name", "last_name", "city")
    joined = modeling.join_lookup(orders, customers, "order_customer_id", "customer_id")
    return joined.select("order_id", "order_customer_id", "customer_id", "first_name",
                         "last_name", "city", "total_amount")


def join_children(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders with their lines; an order without lines keeps one row."""
    wh = Warehouse(spark, landing_dir)
    orders = wh.silver(ORDERS).select("order_id", "total_amount")
    lines = wh.silver(ORDER_ITEMS).select(
        "order_item_id", F.col("order_id").alias("line_order_id"), "line_amount"
    )
    joined = modeling.join_children(orders, lines, "order_id", "line_order_id")
    return joined.select("order_id", "total_amount", "order_item_id", "line_amount")


def join_fanout(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders repeated once per employee of their store."""
    wh = Warehouse(spark, landing_dir)
    orders = wh.silver(ORDERS).select("order_id", "store_id")
    staff = wh.silver(EMPLOYEES).select(
        "employee_id", F.col("store_id").alias("staff_store_id"), "job_title"
    )
    joined = modeling.join_fanout(orders, staff, "store_id", "staff_store_id", 1_000_000)
    return joined.select("order_id", "store_id", "employee_id", "job_title")


def _history_columns(silver: DataFrame) -> DataFrame:
    return silver.drop(RUN)


def scd2_initial(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First snapshot of silver customers as of the split: one open version each."""
    landed = Warehouse(spark, landing_dir).landed(CUSTOMERS)
    current = _history_columns(silver_table(_before(landed), CUSTOMERS))
    return history.scd2_initial(current, CUSTOMERS.key)


def scd2_apply(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The split's snapshot, then one snapshot of silver after all runs."""
    wh = Warehouse(spark, landing_dir)
    landed = wh.landed(CUSTOMERS)
    first = history.scd2_initial(
        _history_columns(silver_table(_before(landed), CUSTOMERS)), CUSTOMERS.key
    )
    current = _history_columns(wh.silver(CUSTOMERS))
    return history.scd2_apply(first, current, CUSTOMERS.key)
