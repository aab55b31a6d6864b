"""Persisted jobs: resume after a stop, idempotent reruns, the check gate."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import values
from stratum.plans.jobs import SilverJob, gated_refresh
from stratum.plans.retail import silver_table
from stratum.schemas import ORDER_ITEMS, PRODUCTS
from stratum.sources.landing import read_landing
from stratum.sources.store import TableStore

STOP = datetime(2025, 7, 1, 11, tzinfo=timezone.utc)
COLS = ["order_item_id", "quantity", "line_amount", "updated_timestamp", "synced_at", "processed_at"]


def test_resume_after_stop_equals_uninterrupted(spark, sf0001, tmp_path):
    landed = read_landing(spark, sf0001, ORDER_ITEMS)
    store = TableStore(spark, str(tmp_path / "store"))
    first = SilverJob(store, ORDER_ITEMS).run(landed, until=STOP)
    commit = store.latest_commit(ORDER_ITEMS.silver)
    assert commit.last_run <= STOP.replace(tzinfo=None) or commit.last_run <= STOP
    assert first.agg(F.max("synced_at")).collect()[0][0] is not None
    restarted = SilverJob(TableStore(spark, store.root), ORDER_ITEMS).run(landed)
    whole = silver_table(landed, ORDER_ITEMS)
    assert values(restarted, *COLS) == values(whole, *COLS)
    # A third run over unchanged input writes no new version and changes nothing.
    versions = len(store.commits(ORDER_ITEMS.silver))
    again = SilverJob(store, ORDER_ITEMS).run(landed)
    assert len(store.commits(ORDER_ITEMS.silver)) == versions
    assert values(again, *COLS) == values(whole, *COLS)


def test_gate_stops_on_error_and_rerun_resumes(spark, sf0001, tmp_path):
    root = str(tmp_path / "refresh")
    report = gated_refresh(spark, sf0001, root)
    rows = report.collect()
    store = TableStore(spark, root)
    layers = {r["layer"] for r in rows}
    failed = any(r["status"] == "error" for r in rows if r["layer"] == "silver")
    if failed:
        assert layers == {"silver"}
        assert store.latest_commit("wide_orders") is None
    else:
        assert "wide" in layers
    silver_versions = len(store.commits(PRODUCTS.silver))
    again = gated_refresh(spark, sf0001, root).collect()
    assert len(store.commits(PRODUCTS.silver)) == silver_versions
    assert sorted(r["check_name"] for r in again) == sorted(r["check_name"] for r in rows)


def test_gate_passes_warnings_and_builds_gold(spark, sf0001, tmp_path):
    # Landing tables without the defects the error checks look for.
    clean = tmp_path / "clean"
    for name in ("customers", "stores", "employees", "orders", "order_items"):
        read_landing(spark, sf0001, name).write.parquet(str(clean / f"bronze_{name}.parquet"))
    products = read_landing(spark, sf0001, "products").withColumn(
        "price", F.abs(F.col("price")).cast("decimal(10,2)")
    )
    products.write.parquet(str(clean / "bronze_products.parquet"))
    root = str(tmp_path / "refresh")
    rows = gated_refresh(spark, str(clean), root).collect()
    silver = [r for r in rows if r["layer"] == "silver"]
    assert all(r["status"] == "pass" for r in silver)
    wide = {r["check_name"]: r for r in rows if r["layer"] == "wide"}
    assert set(wide) == {"wide_keys_present", "assert_employees_unique"}
    store = TableStore(spark, root)
    if wide["assert_employees_unique"]["status"] == "error":
        assert store.latest_commit("dim_customers") is None
    else:
        assert store.latest_commit("dim_customers") is not None
        assert {r["layer"] for r in rows} == {"silver", "wide", "gold"}


def write_landing(spark, folder, rows_by_entity):
    """Landing tables built from a few made-up rows per entity."""
    from stratum.schemas import ENTITIES
    from stratum.sources.landing import conform

    synced = datetime(2025, 1, 1, 11, tzinfo=timezone.utc)
    changed = datetime(2024, 12, 1, tzinfo=timezone.utc)
    for name, entity in ENTITIES.items():
        rows = rows_by_entity.get(name, [])
        lead = entity.columns[: len(rows[0])] if rows else [entity.key]
        types = ", ".join(f"{c} {entity.schema[c].dataType.simpleString()}" for c in lead)
        df = spark.createDataFrame(rows, types)
        df = (
            df.withColumn("created_timestamp", F.lit(changed).cast("timestamp"))
            .withColumn("updated_timestamp", F.lit(changed).cast("timestamp"))
            .withColumn("is_active", F.lit("Y"))
            .withColumn("synced_at", F.lit(synced).cast("timestamp"))
        )
        conform(df, entity).write.parquet(f"{folder}/{entity.landing}.parquet")


def test_warnings_do_not_stop_the_refresh(spark, tmp_path):
    from decimal import Decimal

    folder = str(tmp_path / "landing")
    write_landing(
        spark,
        folder,
        {
            "customers": [(100,)],
            "stores": [(1,), (2,)],
            "products": [(500, "bag", "misc", "house", Decimal("0.10"))],
            "employees": [(10, 1)],
            # order 2 is at a store without staff and has no lines: its wide row
            # misses ids (a warning) while every employee stays on one row
            "orders": [(1, 100, 1), (2, 100, 2)],
            "order_items": [(100, 1, 500)],
        },
    )
    root = str(tmp_path / "refresh")
    rows = {r["check_name"]: r for r in gated_refresh(spark, folder, root).collect()}
    assert rows["wide_keys_present"]["status"] == "warn"
    assert rows["assert_employees_unique"]["status"] == "pass"
    assert {r["layer"] for r in rows.values()} == {"silver", "wide", "gold"}
    assert len([r for r in rows.values() if r["layer"] == "gold"]) == 15
    store = TableStore(spark, root)
    assert store.read("dim_customers").count() == 1
    from stratum.plans.jobs import HistoryJob
    from stratum.schemas import CUSTOMERS

    assert HistoryJob(store, CUSTOMERS).history().count() == 1
    assert store.read("fact_orders").count() == 2


def test_history_commits_append_closed_versions(spark, sf0001, tmp_path):
    from stratum.operators.history import scd2_replay
    from stratum.plans.jobs import HistoryJob
    from stratum.schemas import CUSTOMERS

    landed = read_landing(spark, sf0001, CUSTOMERS)
    store = TableStore(spark, str(tmp_path / "store"))
    silver_job, history_job = SilverJob(store, CUSTOMERS), HistoryJob(store, CUSTOMERS)
    silver_job.run(landed, until=STOP)
    history_job.run(landed.where(F.col("synced_at") <= F.lit(STOP)))
    first_closed = store.read("snapshot_customers_closed", 0).count()
    silver_job.run(landed)
    history = history_job.run(landed)
    cols = ["customer_id", "first_name", "updated_timestamp", "valid_from", "valid_to"]
    assert values(history, *cols) == values(scd2_replay(landed, "customer_id"), *cols)
    # the second commit wrote only versions closed by its own runs
    second_closed = store.read("snapshot_customers_closed", 1)
    assert second_closed.join(store.read("snapshot_customers_closed", 0), cols, "inner").count() == 0
    assert first_closed + second_closed.count() == history.where(
        F.year("valid_to") < 9999).count()


def test_history_survives_a_stop_after_the_silver_commit(spark, sf0001, tmp_path):
    """Silver moves on alone for some syncs; the history then catches up with all of them."""
    from stratum.operators.history import scd2_replay
    from stratum.plans.jobs import HistoryJob
    from stratum.schemas import CUSTOMERS

    landed = read_landing(spark, sf0001, CUSTOMERS)
    store = TableStore(spark, str(tmp_path / "store"))
    SilverJob(store, CUSTOMERS).run(landed, until=STOP)
    silver = SilverJob(store, CUSTOMERS).run(landed)
    history = HistoryJob(store, CUSTOMERS).run(landed)
    cols = ["customer_id", "first_name", "updated_timestamp", "valid_from", "valid_to"]
    assert values(history, *cols) == values(scd2_replay(landed, "customer_id"), *cols)
    current = history.where(F.year("valid_to") == 9999)
    assert values(current, "customer_id") == values(silver, "customer_id")


def test_stale_source_blocks_and_severity_can_be_lowered(spark, sf0001, tmp_path):
    from datetime import timedelta

    products = read_landing(spark, sf0001, PRODUCTS)
    price = F.abs("price").cast(products.schema["price"].dataType)
    landed = {"products": products.withColumn("price", price)}
    late = datetime(2035, 1, 1, tzinfo=timezone.utc)
    root = str(tmp_path / "refresh")
    stale = gated_refresh(spark, sf0001, root, landed=landed, error_after=timedelta(days=365), now=late)
    assert {(r["layer"], r["status"]) for r in stale.collect()} == {("source", "error")}
    assert TableStore(spark, root).latest_commit(PRODUCTS.silver) is None

    rows = gated_refresh(
        spark, sf0001, root, landed=landed, error_after=timedelta(days=365),
        severities={"assert_employees_unique": "warn"},
    ).collect()
    assert [sum(r["layer"] == x for r in rows) for x in ("source", "silver", "wide", "gold")] == [6, 3, 2, 15]
    assert {r["check_name"]: r["status"] for r in rows}["assert_employees_unique"] == "warn"
    assert TableStore(spark, root).latest_commit("snapshot_customers") is not None
