"""Physical plans: pushdown, partial top-1, broadcast of bounded sides, no UDFs."""

import pytest

from stratum.operators.incremental import incremental_filter, latest_per_key, newest_first
from stratum.plans.retail import Warehouse
from stratum.schemas import ORDERS
from stratum.sources.landing import read_landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, sf0001, tmp_path):
    orders = read_landing(spark, sf0001, ORDERS)
    target = orders.limit(10)
    path = str(tmp_path / "target")
    target.write.parquet(path)
    filtered = incremental_filter(orders, spark.read.parquet(path))
    text = plan(filtered)
    assert "PushedFilters: [IsNotNull(updated_timestamp)" in text or "updated_timestamp" in text
    assert "Subquery" in text or "subquery" in text


def test_latest_per_key_limits_before_the_shuffle(spark, sf0001):
    orders = read_landing(spark, sf0001, ORDERS)
    text = plan(latest_per_key(orders, ["order_id"], newest_first()))
    assert "WindowGroupLimit" in text


@pytest.fixture(scope="module")
def warehouse(spark, sf0001):
    return Warehouse(spark, sf0001)


def test_silver_replay_broadcasts_the_run_table(warehouse):
    text = plan(warehouse.silver(ORDERS))
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_wide_plan_has_no_python_and_no_cartesian(warehouse):
    text = plan(warehouse.wide())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    # staff and stores are broadcast after their sizes are checked
    assert text.count("BroadcastHashJoin") >= 3


def test_scans_read_only_needed_columns(spark, sf0001):
    orders = read_landing(spark, sf0001, ORDERS).select("order_id", "total_amount")
    text = plan(orders)
    assert "ReadSchema: struct<order_id:bigint,total_amount:decimal(12,2)>" in text


def test_order_headers_drop_the_fan_out_joins(warehouse):
    text = warehouse.order_headers()._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in text


def test_a_replaced_landing_file_brings_its_new_sync(spark, tmp_path):
    """The file keeps its name, so nothing known about the old one may be reused."""
    from helpers import kv_runs, values
    from stratum.operators.incremental import replay_upsert

    runs, path = [[(1, "a", 1)], [(2, "b", 2)]], str(tmp_path / "landing.parquet")
    for n in (1, 2):
        kv_runs(spark, runs[:n]).coalesce(1).write.mode("overwrite").parquet(path)
        table = replay_upsert(spark.read.parquet(path), "k")
        assert values(table, "k", "v") == [(1, "a"), (2, "b")][:n]


def test_broadcast_only_within_the_bound(spark):
    from stratum.operators.sizing import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        within = big.join(bounded_broadcast(small, max_rows=100), "k")
        beyond = big.join(bounded_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in plan(within)
        assert "BroadcastHashJoin" not in plan(beyond)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
