"""The retail warehouse composed from the generic operators.

Layers: landing (bronze) -> keyed silver tables -> one wide table -> gold
dimensions and facts, plus type-2 snapshots of the four dimension sources.

Builds take a clock: per-run stamps (``processed_at``) and one build stamp per
gold table. By default a replay uses logical time - each run is stamped with
its sync time and a build with the latest sync it includes - so rebuilding
from the same landing data gives identical tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import as_column
from stratum.operators.history import scd2_replay
from stratum.operators.incremental import (
    STAMP,
    latest_per_key,
    newest_first,
    replay_upsert,
)
from stratum.operators.modeling import (
    audit_stamp,
    distinct_rows,
    hot_keys,
    join_children,
    join_fanout,
    join_lookup,
    salted_lookup,
)
from stratum.schemas import (
    CURSOR,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RUN,
    STORES,
    Entity,
)
from stratum.sources.landing import conform, read_landing

# Stores and staff do not grow with sales volume; they are broadcast to the
# wide join when a count confirms they are under this many rows.
BOUNDED_DIMENSION_ROWS = 200_000


@dataclass
class Landing:
    """The six landing tables of one landing folder, read with declared schemas."""

    spark: SparkSession
    landing_dir: str

    def table(self, entity: Entity | str) -> DataFrame:
        return read_landing(self.spark, self.landing_dir, entity)

    def latest_sync(self, *entities: Entity) -> Column:
        """Logical build time: the latest sync among the given landing tables."""
        entities = entities or tuple(ENTITIES.values())
        marks = [self.table(e).agg(F.max(RUN)).scalar() for e in entities]
        return marks[0] if len(marks) == 1 else F.greatest(*marks)


def audit_columns(prefix: str) -> list[Column]:
    return [
        F.col("created_timestamp").alias(f"{prefix}_created_timestamp"),
        F.col(CURSOR).alias(f"{prefix}_updated_timestamp"),
        F.col("is_active").alias(f"{prefix}_is_active"),
        F.col(STAMP).alias(f"{prefix}_processed_at"),
    ]


# -- silver ------------------------------------------------------------------------


def silver_table(
    landed: DataFrame,
    entity: Entity,
    previous: DataFrame | None = None,
    run_clock: Callable[[Column], Column] | None = None,
    start_mark: Column | None = None,
) -> DataFrame:
    """The keyed silver table after applying every sync run of ``landed``."""
    return replay_upsert(
        conform(landed, entity), entity.key, CURSOR, RUN,
        previous=previous, run_clock=run_clock, start_mark=start_mark,
    )


def silver_full_refresh(landed: DataFrame, entity: Entity, stamp: Column) -> DataFrame:
    """Silver rebuilt from every landed row as one batch, ignoring any mark."""
    rows = conform(landed, entity)
    ties = [c for c in entity.columns if c not in (entity.key, CURSOR, RUN)]
    winners = latest_per_key(rows, [entity.key], newest_first(CURSOR, RUN, ties))
    return audit_stamp(winners, STAMP, stamp)


# -- gold ------------------------------------------------------------------------------


def dimension(silver: DataFrame, entity: Entity, build_ts: Column) -> DataFrame:
    """Newest silver row per key, without the sync column, plus the build stamp."""
    cols = [c for c in silver.columns if c != RUN]
    ties = [c for c in cols if c not in (entity.key, CURSOR)]
    newest = latest_per_key(silver.select(*cols), [entity.key], newest_first(CURSOR, None, ties))
    return audit_stamp(newest, f"{entity.prefix}_gold_processed_at", build_ts)


def fact_order_items(silver_items: DataFrame, build_ts: Column) -> DataFrame:
    cols = [c for c in silver_items.columns if c != RUN]
    return audit_stamp(silver_items.select(*cols), "fct_processed_at", build_ts)


def fact_orders_per_order(silver_orders: DataFrame, build_ts: Column) -> DataFrame:
    """One row per silver order, so order totals add up."""
    cols = [c for c in silver_orders.columns if c != RUN]
    return audit_stamp(silver_orders.select(*cols), "fct_processed_at", build_ts)


ORDER_STEPS = {
    "placed_at": "PLACED",
    "shipped_at": "SHIPPED",
    "delivered_at": "DELIVERED",
    "completed_at": "COMPLETED",
    "cancelled_at": "CANCELLED",
    "returned_at": "RETURNED",
}


def order_lifecycle(landed_orders: DataFrame) -> DataFrame:
    """When each order first had each status, from all its landed versions.

    A time is NULL if no sync ever saw the order in that status. Repeated and late
    rows don't matter, as each time is a minimum; partial minima are taken before
    the shuffle.
    """
    status = F.upper(F.trim("order_status"))
    times = landed_orders.groupBy("order_id").agg(
        F.min("created_timestamp").alias("created_at"),
        *[F.min(F.when(status == value, F.col(CURSOR))).alias(name) for name, value in ORDER_STEPS.items()],
    )
    taken = F.unix_micros("delivered_at") - F.unix_micros("created_at")
    return times.withColumn("delivery_seconds", F.floor(taken / F.lit(1_000_000)).cast("bigint"))


def monthly_sales(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue by month, store and product category.

    Every fact line counts once. Lines whose order or product is missing, or has
    no value there, count under NULL. Case and outer spaces of a category don't matter.
    """
    month = F.trunc(F.to_date("order_timestamp"), "month")
    sold = orders.select("order_id", month.alias("month"), "store_id")
    kinds = products.select("product_id", F.lower(F.trim("category")).alias("category"))
    lines = items.select("order_id", "product_id", "quantity", "line_amount")
    return lines.join(sold, "order_id", "left").join(kinds, "product_id", "left").groupBy(
        "month", "store_id", "category"
    ).agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


WIDE_COLUMNS = [
    "order_id",
    "store_id",
    "order_timestamp",
    "payment_method",
    "order_status",
    "total_amount",
    "order_created_timestamp",
    "order_updated_timestamp",
    "order_is_active",
    "order_processed_at",
    "obt_b_processed_at",
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_city",
    "customer_province",
    "customer_country",
    "customer_created_timestamp",
    "customer_updated_timestamp",
    "customer_is_active",
    "customer_processed_at",
    "order_item_id",
    "quantity",
    "unit_price",
    "line_amount",
    "order_item_created_timestamp",
    "order_item_updated_timestamp",
    "order_item_is_active",
    "order_item_processed_at",
    "product_id",
    "product_name",
    "category",
    "brand",
    "price",
    "product_created_timestamp",
    "product_updated_timestamp",
    "product_is_active",
    "product_processed_at",
    "employee_id",
    "employee_first_name",
    "employee_last_name",
    "employee_email",
    "job_title",
    "salary",
    "employee_created_timestamp",
    "employee_updated_timestamp",
    "employee_is_active",
    "employee_processed_at",
    "store_name",
    "store_city",
    "store_province",
    "store_country",
    "store_created_timestamp",
    "store_updated_timestamp",
    "store_is_active",
    "store_processed_at",
]


def wide_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    build_ts: Column,
    bounded_rows: int = BOUNDED_DIMENSION_ROWS,
    salt_hot_keys: bool = False,
) -> DataFrame:
    """Every order joined to its customer, lines, products, store and staff.

    Each order yields max(1, lines) x max(1, store staff) rows. Ids of looked-up
    entities come from the matched side (NULL when missing); ``store_id`` comes
    from the order. Join order: lines get their product first and orders their
    customer and store, then orders meet lines on ``order_id``, and the staff
    fan-out comes last as a broadcast join so nothing is ever shuffled on the
    few, skewed store ids.

    Hot customers and products are split by adaptive execution at run time;
    with ``salt_hot_keys`` they are found up front (frequent-items sketch) and
    salted instead, for clusters that run without adaptive skew handling.
    """
    head = orders.select(
        "order_id",
        "store_id",
        "order_timestamp",
        "payment_method",
        "order_status",
        "total_amount",
        *audit_columns("order"),
        F.col("customer_id").alias("__order_customer_id"),
    )
    cust = customers.select(
        "customer_id",
        *[F.col(c).alias(f"customer_{c}") for c in
          ("first_name", "last_name", "email", "phone", "city", "province", "country")],
        *audit_columns("customer"),
    )
    store = stores.select(
        F.col("store_id").alias("__store_key"),
        F.col("store_name"),
        F.col("city").alias("store_city"),
        F.col("province").alias("store_province"),
        F.col("country").alias("store_country"),
        *audit_columns("store"),
    )
    lines = items.select(
        "order_item_id",
        F.col("order_id").alias("__line_order_id"),
        F.col("product_id").alias("__line_product_id"),
        "quantity",
        "unit_price",
        "line_amount",
        *audit_columns("order_item"),
    )
    prod = products.select(
        "product_id", "product_name", "category", "brand", "price", *audit_columns("product")
    )
    staff = employees.select(
        "employee_id",
        F.col("store_id").alias("__staff_store_id"),
        F.col("first_name").alias("employee_first_name"),
        F.col("last_name").alias("employee_last_name"),
        F.col("email").alias("employee_email"),
        "job_title",
        "salary",
        *audit_columns("employee"),
    )
    if salt_hot_keys:
        hot_products = hot_keys(lines, "__line_product_id")
        hot_customers = hot_keys(head, "__order_customer_id")
        lines = salted_lookup(lines, prod, "__line_product_id", "product_id", hot_products)
        head = salted_lookup(head, cust, "__order_customer_id", "customer_id", hot_customers)
    else:
        lines = join_lookup(lines, prod, "__line_product_id", "product_id")
        head = join_lookup(head, cust, "__order_customer_id", "customer_id")
    head = join_lookup(head, store, "store_id", "__store_key", broadcast_max_rows=bounded_rows)
    wide = join_children(head, lines, "order_id", "__line_order_id")
    wide = join_fanout(wide, staff, "store_id", "__staff_store_id", broadcast_max_rows=bounded_rows)
    wide = wide.withColumn("obt_b_processed_at", build_ts)
    return wide.select(*WIDE_COLUMNS)


HEADER_COLUMNS = [
    "order_id",
    "payment_method",
    "order_status",
    "order_timestamp",
    "order_created_timestamp",
    "order_updated_timestamp",
    "order_is_active",
    "order_processed_at",
    "obt_b_processed_at",
]


def order_headers(wide: DataFrame, build_ts: Column) -> DataFrame:
    """One header row per order: the distinct order columns of the wide table."""
    return audit_stamp(distinct_rows(wide, HEADER_COLUMNS), "order_gold_processed_at", build_ts)


FACT_ORDER_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "store_id",
    "employee_id",
    "customer_id",
    "total_amount",
    "quantity",
    "unit_price",
    "line_amount",
]


def fact_orders(wide: DataFrame) -> DataFrame:
    """Six ids and four measures at the wide table's grain, repeats kept."""
    return wide.select(*FACT_ORDER_COLUMNS)


def gold_tables(silver: dict[str, DataFrame], wide: DataFrame, build_ts: Column) -> dict[str, DataFrame]:
    """All dimensions and facts by table name, from silver tables by entity name."""
    dimensions = {
        f"dim_{e.name}": dimension(silver[e.name], e, build_ts) for e in (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES)
    }
    return dimensions | {
        "order_headers": order_headers(wide, build_ts),
        "fact_orders": fact_orders(wide),
        "fact_order_items": fact_order_items(silver["order_items"], build_ts),
        "fact_orders_per_order": fact_orders_per_order(silver["orders"], build_ts),
    }


# -- history -----------------------------------------------------------------------------


def snapshot(landed: DataFrame, entity: Entity, run_clock=None) -> DataFrame:
    """Type-2 history of the silver table, snapshotted after every sync run."""
    return scd2_replay(conform(landed, entity), entity.key, CURSOR, RUN, run_clock=run_clock)


# -- whole refresh, lazily -------------------------------------------------------------


class Warehouse:
    """Lazy frames of every table of one refresh over a landing folder.

    Nothing is computed until a frame is used; frames are built once per
    instance, so a query that needs silver orders twice plans them once.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, build_ts: object | None = None):
        self.landing = Landing(spark, landing_dir)
        self._build_ts = build_ts
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    def build_ts(self, *entities: Entity) -> Column:
        if self._build_ts is not None:
            return as_column(self._build_ts)
        return self.landing.latest_sync(*entities)

    def landed(self, entity: Entity) -> DataFrame:
        return self._memo(f"bronze_{entity.name}", lambda: self.landing.table(entity))

    def silver(self, entity: Entity) -> DataFrame:
        return self._memo(entity.silver, lambda: silver_table(self.landed(entity), entity))

    def wide(self) -> DataFrame:
        return self._memo(
            "wide_orders",
            lambda: wide_orders(
                self.silver(ORDERS),
                self.silver(CUSTOMERS),
                self.silver(ORDER_ITEMS),
                self.silver(PRODUCTS),
                self.silver(EMPLOYEES),
                self.silver(STORES),
                self.build_ts(),
            ),
        )

    def dim(self, entity: Entity) -> DataFrame:
        return self._memo(
            f"dim_{entity.name}",
            lambda: dimension(self.silver(entity), entity, self.build_ts(entity)),
        )

    def fact_order_items(self) -> DataFrame:
        return self._memo(
            "fact_order_items",
            lambda: fact_order_items(self.silver(ORDER_ITEMS), self.build_ts(ORDER_ITEMS)),
        )

    def fact_orders(self) -> DataFrame:
        return self._memo("fact_orders", lambda: fact_orders(self.wide()))

    def fact_orders_per_order(self) -> DataFrame:
        return self._memo(
            "fact_orders_per_order",
            lambda: fact_orders_per_order(self.silver(ORDERS), self.build_ts(ORDERS)),
        )

    def order_headers(self) -> DataFrame:
        return self._memo("order_headers", lambda: order_headers(self.wide(), self.build_ts()))

    def snapshot(self, entity: Entity) -> DataFrame:
        return self._memo(
            f"snapshot_{entity.name}", lambda: snapshot(self.landed(entity), entity)
        )

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim(CUSTOMERS),
            "dim_stores": self.dim(STORES),
            "dim_products": self.dim(PRODUCTS),
            "dim_employees": self.dim(EMPLOYEES),
            "order_headers": self.order_headers(),
            "fact_orders": self.fact_orders(),
            "fact_order_items": self.fact_order_items(),
            "fact_orders_per_order": self.fact_orders_per_order(),
        }


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
