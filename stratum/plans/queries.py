"""Ready-made queries over a landing folder.

Each function takes a SparkSession and the folder holding the six
``bronze_<entity>.parquet`` landing tables and returns a DataFrame. Queries with
a ``root`` write their table there (by default under the session's checkpoint
folder) and return what was written; the others are lazy. The jobs behind them
live in ``stratum.plans.jobs``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import as_column, floor_timestamp
from stratum.operators import checks as chk
from stratum.operators import explore, history, landing_quality
from stratum.plans import jobs, retail
from stratum.plans.jobs import HistoryJob, SilverJob
from stratum.plans.retail import Warehouse, silver_full_refresh, union_all
from stratum.plans.suites import WIDE_IDS, gold_suite, silver_suite
from stratum.schemas import (
    CURSOR,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REFERENCES,
    RUN,
    STORES,
    Entity,
)
from stratum.session import work_root
from stratum.sources.cdc import ChangeCapture, cdc_extract
from stratum.sources.landing import read_landing, read_landing_files
from stratum.sources.store import TableStore

# Default moment of the point-in-time customer dimension.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

# The sync that first copied every record, whatever its age.
INITIAL_COPY = datetime(2025, 1, 1, 11, tzinfo=timezone.utc)


# -- silver, lazily (the persisted jobs are in stratum.plans.jobs) ------------------


def silver_lazy(spark: SparkSession, landing_dir: str, entity: str) -> DataFrame:
    return Warehouse(spark, landing_dir).silver(ENTITIES[entity])


def _rebuilt(spark: SparkSession, table: str, df: DataFrame, root: str | None) -> DataFrame:
    """Replace a stored table whole and return what was written."""
    store = TableStore(spark, root or work_root(spark, table))
    commit = store.write(table, df, note="rebuild")
    return store.read(table, commit.version)


def silver_orders_full_refresh(
    spark: SparkSession, landing_dir: str, root: str | None = None
) -> DataFrame:
    """Silver orders rebuilt over every landed row as one batch, no mark."""
    wh = Warehouse(spark, landing_dir)
    orders = silver_full_refresh(wh.landed(ORDERS), ORDERS, wh.build_ts(ORDERS))
    return _rebuilt(spark, ORDERS.silver, orders, root)


# -- wide and gold: each query replaces its table under ``root`` --------------------------


def wide_orders(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "wide_orders", Warehouse(spark, landing_dir).wide(), root)


def dim_customers(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "dim_customers", Warehouse(spark, landing_dir).dim(CUSTOMERS), root)


def dim_stores(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "dim_stores", Warehouse(spark, landing_dir).dim(STORES), root)


def dim_products(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "dim_products", Warehouse(spark, landing_dir).dim(PRODUCTS), root)


def dim_employees(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "dim_employees", Warehouse(spark, landing_dir).dim(EMPLOYEES), root)


def order_headers(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "order_headers", Warehouse(spark, landing_dir).order_headers(), root)


def fact_orders(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "fact_orders", Warehouse(spark, landing_dir).fact_orders(), root)


def fact_order_items(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "fact_order_items", Warehouse(spark, landing_dir).fact_order_items(), root)


def fact_orders_per_order(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _rebuilt(spark, "fact_orders_per_order", Warehouse(spark, landing_dir).fact_orders_per_order(), root)


# -- history --------------------------------------------------------------------------


def _history_job(
    spark: SparkSession, landing_dir: str, entity: Entity, root: str | None
) -> DataFrame:
    """Advance the stored history by every sync it lacks; a rerun adds nothing."""
    store = TableStore(spark, root or work_root(spark, f"snapshot_{entity.name}"))
    return HistoryJob(store, entity).run(read_landing(spark, landing_dir, entity))


def snapshot_customers(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _history_job(spark, landing_dir, CUSTOMERS, root)


def snapshot_stores(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _history_job(spark, landing_dir, STORES, root)


def snapshot_products(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _history_job(spark, landing_dir, PRODUCTS, root)


def snapshot_employees(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _history_job(spark, landing_dir, EMPLOYEES, root)


def snapshot_active_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return history.active_versions(Warehouse(spark, landing_dir).snapshot(CUSTOMERS))


def snapshot_changed_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    return history.changed_keys(Warehouse(spark, landing_dir).snapshot(CUSTOMERS), "customer_id")


def snapshot_interval_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        history.interval_problems(wh.snapshot(e), e.key).select(
            F.lit(f"snapshot_{e.name}").alias("snapshot"), "record_id", "problem"
        )
        for e in (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES)
    ]
    return union_all(parts)


BUSINESS_CUSTOMER_COLUMNS = [c for c in CUSTOMERS.columns if c != RUN]


def customers_as_of(
    spark: SparkSession, landing_dir: str, moment: object = DEFAULT_AS_OF
) -> DataFrame:
    """Each customer's recorded version valid at ``moment``."""
    snap = Warehouse(spark, landing_dir).snapshot(CUSTOMERS)
    return history.as_of(snap, moment).select(
        *BUSINESS_CUSTOMER_COLUMNS, history.VALID_FROM, history.VALID_TO
    )


def customers_full_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    landed = Warehouse(spark, landing_dir).landed(CUSTOMERS)
    return history.change_log_history(
        landed, CUSTOMERS.key, CURSOR, RUN, columns=BUSINESS_CUSTOMER_COLUMNS
    )


def order_items_product_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order line with the product version valid when its order was placed.

    An equi-join on product_id with the validity range as a join filter: a
    product has at most one version per snapshot run, so the per-key candidate
    set is bounded by the number of runs, and at most one version matches.
    """
    wh = Warehouse(spark, landing_dir)
    lines = wh.fact_order_items().select("order_item_id", "order_id", "product_id")
    orders = wh.silver(ORDERS).select(
        F.col("order_id").alias("__o_id"), "order_timestamp"
    )
    versions = wh.snapshot(PRODUCTS).select(
        F.col("product_id").alias("__v_product_id"),
        "product_name",
        "category",
        "price",
        history.VALID_FROM,
        history.VALID_TO,
    )
    placed = lines.join(orders, lines["order_id"] == orders["__o_id"], "left")
    matched = placed.join(
        versions,
        (placed["product_id"] == versions["__v_product_id"])
        & (versions[history.VALID_FROM] <= placed["order_timestamp"])
        & (placed["order_timestamp"] < versions[history.VALID_TO]),
        "left",
    )
    return matched.select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_timestamp",
        "product_name",
        "category",
        "price",
        history.VALID_FROM,
    )


# -- single checks --------------------------------------------------------------------


def check_product_price_nonnegative(spark: SparkSession, landing_dir: str) -> DataFrame:
    silver = Warehouse(spark, landing_dir).silver(PRODUCTS)
    return chk.check_expression(silver, F.col("price") >= 0).select("product_id", "price")


def check_order_id_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    silver = Warehouse(spark, landing_dir).silver(ORDERS)
    return chk.check_not_null(silver, "order_id").select("order_id", "customer_id", CURSOR)


def check_order_id_unique(spark: SparkSession, landing_dir: str) -> DataFrame:
    return chk.check_unique(Warehouse(spark, landing_dir).silver(ORDERS), "order_id")


def check_wide_keys_present(spark: SparkSession, landing_dir: str) -> DataFrame:
    return chk.check_keys_present(Warehouse(spark, landing_dir).wide(), WIDE_IDS)


def check_item_product_exists(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    return chk.check_relationships(
        wh.fact_order_items(), "product_id", wh.dim(PRODUCTS), "product_id"
    ).select("order_item_id", "product_id")


def check_line_amount_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    fact = Warehouse(spark, landing_dir).fact_order_items()
    return chk.check_accepted_range(fact, "line_amount", min_value=0).select(
        "order_item_id", "quantity", "line_amount"
    )


def check_employee_store_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    dim = Warehouse(spark, landing_dir).dim(EMPLOYEES)
    return chk.check_not_null(dim, "store_id").select("employee_id", "job_title", "is_active")


# -- suites ------------------------------------------------------------------------------


def silver_layer_tests(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    return silver_suite(
        {"silver_products": wh.silver(PRODUCTS), "silver_orders": wh.silver(ORDERS)}
    )


def gold_layer_tests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fifteen gold checks; they read the dimensions and the line fact only."""
    wh = Warehouse(spark, landing_dir)
    return gold_suite(
        {
            "dim_customers": wh.dim(CUSTOMERS),
            "dim_stores": wh.dim(STORES),
            "dim_products": wh.dim(PRODUCTS),
            "dim_employees": wh.dim(EMPLOYEES),
            "fact_order_items": wh.fact_order_items(),
        }
    )


def source_freshness(
    spark: SparkSession,
    landing_dir: str,
    now: object | None = None,
    warn_after: timedelta | None = timedelta(hours=24),
    error_after: timedelta | None = timedelta(hours=48),
) -> DataFrame:
    """Staleness of each landing table's newest change.

    ``now`` defaults to the latest sync time, the moment a daily refresh would
    run; the default thresholds grade a daily sync.
    """
    wh = Warehouse(spark, landing_dir)
    now_col = as_column(now) if now is not None else wh.landing.latest_sync()
    tables = {name: wh.landed(e) for name, e in ENTITIES.items()}
    report = chk.check_freshness(tables, CURSOR, now_col, warn_after, error_after)
    if report is None:
        schema = "table_name string, newest timestamp, age_seconds bigint, status string"
        return spark.createDataFrame([], schema)
    return report


# -- exploration ---------------------------------------------------------------------------


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver references whose parent record is missing, all five references."""
    wh = Warehouse(spark, landing_dir)
    parts = []
    for child, column, parent in REFERENCES:
        orphans = chk.check_relationships(wh.silver(child), column, wh.silver(parent), parent.key)
        parts.append(
            orphans.select(
                F.lit(f"{child.name}.{column}").alias("reference"),
                F.col(child.key).alias("child_id"),
                F.col(column).alias("missing_id"),
            )
        )
    return union_all(parts)


def layer_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    tables = {e.landing: wh.landed(e) for e in ENTITIES.values()}
    tables.update({e.silver: wh.silver(e) for e in ENTITIES.values()})
    tables["wide_orders"] = wh.wide()
    gold = wh.gold_tables()
    for name in (
        "dim_customers",
        "dim_stores",
        "dim_products",
        "dim_employees",
        "order_headers",
        "fact_orders",
        "fact_order_items",
        "fact_orders_per_order",
    ):
        tables[name] = gold[name]
    return explore.row_counts(tables)


def active_orders_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    silver = Warehouse(spark, landing_dir).silver(ORDERS)
    return explore.row_count(silver, F.col("is_active") == F.lit("Y"), "active_orders").select(
        F.col("active_orders").cast("bigint")
    )


def dimension_duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        explore.duplicate_keys(wh.dim(e), e.key).select(
            F.lit(f"dim_{e.name}").alias("dimension"), F.col(e.key).alias("key_value"), "n"
        )
        for e in (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES)
    ]
    return union_all(parts)


def bronze_duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        landing_quality.landed_key_repeats(wh.landed(e), e.key).select(
            F.lit(e.name).alias("table_name"), "record_id", "n", "versions"
        )
        for e in ENTITIES.values()
    ]
    return union_all(parts)


def order_fact_lookup(
    spark: SparkSession, landing_dir: str, order_id: int | None = None
) -> DataFrame:
    """Every coded order-fact row of one order; by default the newest order id."""
    wh = Warehouse(spark, landing_dir)
    target = order_id
    if target is None:
        target = wh.silver(ORDERS).agg(F.max("order_id")).scalar()
    return explore.key_lookup(wh.fact_orders(), "order_id", target)


def table_preview(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    return explore.preview(Warehouse(spark, landing_dir).silver(CUSTOMERS), n)


def bronze_high_water_marks(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        wh.landed(e).agg(
            F.coalesce(F.max(CURSOR), floor_timestamp()).alias("high_water_mark"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(e.name).alias("table_name"), "high_water_mark", "rows")
        for e in ENTITIES.values()
    ]
    return union_all(parts)


def silver_skipped_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        landing_quality.skipped_rows(wh.landed(e), e.key).select(
            F.lit(e.name).alias("table_name"), "record_id", CURSOR, RUN, "mark", "reason"
        )
        for e in ENTITIES.values()
    ]
    return union_all(parts)


def silver_run_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        landing_quality.run_metrics(wh.landed(e), e.key).select(
            F.lit(e.name).alias("table_name"),
            RUN,
            "rows_read",
            "rows_skipped",
            "inserted",
            "replaced",
            "mark_after",
        )
        for e in ENTITIES.values()
    ]
    return union_all(parts)


def bronze_replayed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        landing_quality.replayed_rows(wh.landed(e)).select(
            F.lit(e.name).alias("table_name"), RUN, "rows", "replays"
        )
        for e in ENTITIES.values()
    ]
    return union_all(parts)


# Columns whose distinct values are estimated, per landing table.
DISTINCT_COLUMNS = {
    "customers": ["customer_id"],
    "stores": ["store_id"],
    "products": ["product_id"],
    "employees": ["employee_id"],
    "orders": ["order_id", "customer_id", "store_id"],
    "order_items": ["order_item_id", "order_id", "product_id"],
}


def approx_distinct_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        landing_quality.approx_distinct(wh.landed(ENTITIES[name]), cols).select(
            F.lit(name).alias("table_name"), "column_name", "approx_distinct", "rows"
        )
        for name, cols in DISTINCT_COLUMNS.items()
    ]
    return union_all(parts)


def approx_sync_lag_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    parts = [
        landing_quality.approx_lag_quantiles(wh.landed(e), INITIAL_COPY).select(
            F.lit(e.name).alias("table_name"), "n", "p50", "p90", "p99"
        )
        for e in ENTITIES.values()
    ]
    return union_all(parts)


def missed_sync_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days on which no table received its daily sync, and the changes that came late because of it."""
    wh = Warehouse(spark, landing_dir)
    return landing_quality.missed_sync_days(union_all([wh.landed(e).select(RUN, CURSOR) for e in ENTITIES.values()]))


def order_lifecycle(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """When each order was placed, shipped, delivered, completed, cancelled or returned."""
    times = retail.order_lifecycle(read_landing(spark, landing_dir, ORDERS))
    return _rebuilt(spark, "fact_order_lifecycle", times, root)


def monthly_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sales of each month by store and product category, from facts without fan-out."""
    wh = Warehouse(spark, landing_dir)
    return retail.monthly_sales(wh.fact_order_items(), wh.fact_orders_per_order(), wh.dim(PRODUCTS))


def wide_fanout_per_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per order: its lines, its store's staff and its wide rows.

    Every input is first reduced to one row per join key (partial
    aggregation), so the joins are between per-order and per-store counts.
    """
    wh = Warehouse(spark, landing_dir)
    orders = wh.silver(ORDERS).select("order_id", "store_id")
    lines = wh.silver(ORDER_ITEMS).groupBy(F.col("order_id").alias("__l_order")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    staff = (
        wh.silver(EMPLOYEES)
        .where(F.col("store_id").isNotNull())
        .groupBy(F.col("store_id").alias("__e_store"))
        .agg(F.count(F.lit(1)).alias("store_employees"))
    )
    wide = wh.wide().groupBy(F.col("order_id").alias("__w_order")).agg(
        F.count(F.lit(1)).alias("wide_rows")
    )
    out = (
        orders.join(lines, orders["order_id"] == lines["__l_order"], "left")
        .join(staff, orders["store_id"] == staff["__e_store"], "left")
        .join(wide, orders["order_id"] == wide["__w_order"], "left")
    )
    return out.select(
        "order_id",
        "store_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("store_employees", F.lit(0)).cast("bigint").alias("store_employees"),
        F.coalesce("wide_rows", F.lit(0)).cast("bigint").alias("wide_rows"),
    )


def employees_per_store(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = Warehouse(spark, landing_dir)
    staff = (
        wh.dim(EMPLOYEES)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.count_if(F.col("is_active") == F.lit("Y")).alias("active_employees"),
        )
    )
    stores = wh.dim(STORES).select(F.col("store_id").alias("__s_id")).distinct()
    joined = staff.join(stores, staff["store_id"] == stores["__s_id"], "full")
    return joined.select(
        F.coalesce(F.col("store_id"), F.col("__s_id")).alias("store_id"),
        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
        F.coalesce("active_employees", F.lit(0)).cast("bigint").alias("active_employees"),
        F.col("__s_id").isNotNull().alias("store_known"),
    )


def order_total_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders whose recorded total differs from the sum of their silver lines."""
    wh = Warehouse(spark, landing_dir)
    lines = wh.silver(ORDER_ITEMS).groupBy(F.col("order_id").alias("__l_order")).agg(
        F.sum("line_amount").alias("__sum"), F.count(F.lit(1)).alias("lines")
    )
    orders = wh.silver(ORDERS).select("order_id", "total_amount")
    joined = orders.join(lines, orders["order_id"] == lines["__l_order"], "left")
    total = F.coalesce(F.col("__sum"), F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "order_id",
        "total_amount",
        total.alias("lines_total"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    ).where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))


# -- persisted jobs ------------------------------------------------------------------------

# The order-line job of ``silver_resume_after_stop`` is stopped after this run.
RESUME_STOP_AFTER = datetime(2025, 7, 1, 11, 0, tzinfo=timezone.utc)
# Default change-capture window of ``bronze_cdc_extract``.
CDC_CHECKPOINT = datetime(2025, 6, 1, tzinfo=timezone.utc)
CDC_UPPER = datetime(2025, 6, 8, tzinfo=timezone.utc)


def _silver_job(spark: SparkSession, landing_dir: str, entity: str, root: str | None) -> DataFrame:
    e = ENTITIES[entity]
    store = TableStore(spark, root or work_root(spark, e.silver))
    return SilverJob(store, e).run(read_landing(spark, landing_dir, e))


def silver_customers(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Upsert every landed customer sync into a persisted silver table."""
    return _silver_job(spark, landing_dir, "customers", root)


def silver_stores(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _silver_job(spark, landing_dir, "stores", root)


def silver_products(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _silver_job(spark, landing_dir, "products", root)


def silver_employees(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _silver_job(spark, landing_dir, "employees", root)


def silver_orders(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _silver_job(spark, landing_dir, "orders", root)


def silver_order_items(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    return _silver_job(spark, landing_dir, "order_items", root)


def silver_resume_after_stop(
    spark: SparkSession,
    landing_dir: str,
    stop_after: datetime = RESUME_STOP_AFTER,
    root: str | None = None,
) -> DataFrame:
    """The order-line job stopped after ``stop_after``, then restarted.

    The first job commits the runs up to ``stop_after`` and ends. A new job
    object - sharing nothing with the first but the store - reads the
    committed table and its progress and applies the remaining runs.
    """
    store = TableStore(spark, root or work_root(spark, "silver_resume"))
    landed = read_landing(spark, landing_dir, ORDER_ITEMS)
    SilverJob(store, ORDER_ITEMS).run(landed, until=stop_after)
    restarted = SilverJob(TableStore(spark, store.root), ORDER_ITEMS)
    return restarted.run(read_landing(spark, landing_dir, ORDER_ITEMS))


def _silver_jobs(store: TableStore, landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bring all silver tables of a store up to date, side by side."""
    return jobs.concurrently(
        {name: (lambda n=name: SilverJob(store, ENTITIES[n]).run(landed[n])) for name in ENTITIES}
    )


def silver_full_refresh_recovery(
    spark: SparkSession, landing_dir: str, root: str | None = None
) -> DataFrame:
    """Replace all silver tables by full rebuilds and list the late changes this recovers.

    One row per record that was missing or moves to another change time.
    """
    store = TableStore(spark, root or work_root(spark, "full_refresh"))
    landed = {name: read_landing(spark, landing_dir, e) for name, e in ENTITIES.items()}
    _silver_jobs(store, landed)
    found = jobs.concurrently(
        {name: (lambda n=name: SilverJob(store, ENTITIES[n]).refresh(landed[n])) for name in ENTITIES}
    )
    return union_all([df.select(F.lit(name).alias("table_name"), "*") for name, df in found.items()])


def gated_refresh(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """The whole refresh with its check gates; see ``stratum.plans.jobs``."""
    return jobs.gated_refresh(spark, landing_dir, root or work_root(spark, "refresh"))


def bronze_cdc_extract(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: datetime = CDC_CHECKPOINT,
    upper: datetime = CDC_UPPER,
    root: str | None = None,
) -> DataFrame:
    """Append one window of order changes to a landing table and return them.

    The landed orders stand in for the source's change log. ``checkpoint`` is
    where the capture starts when ``root`` holds no checkpoint yet; the stored
    one advances only after the append, so a restart repeats or adds nothing.
    """
    root = root or work_root(spark, "capture")
    landing = f"{root}/{ORDERS.landing}.parquet"
    source = read_landing(spark, landing_dir, ORDERS).drop(RUN)
    capture = ChangeCapture(spark, f"{root}/_checkpoints")
    if capture.stored_checkpoint(ORDERS) is None:
        capture.advance(ORDERS, checkpoint, checkpoint, checkpoint)
    capture.run(source, ORDERS, landing, upper)
    landed = read_landing_files(spark, landing, ORDERS).drop(RUN)
    return cdc_extract(landed, checkpoint, upper)


def silver_over_landing_files(
    spark: SparkSession, path: str, entity: str, root: str | None = None
) -> DataFrame:
    """Silver upsert over a landing folder whose files need not share a schema."""
    e = ENTITIES[entity]
    store = TableStore(spark, root or work_root(spark, e.silver))
    return SilverJob(store, e).run(read_landing_files(spark, path, e))
