"""The wide table's fan-out and the facts built from it (hand-worked case)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stratum.operators.checks import check_keys_present, check_relationships, duplicate_values
from stratum.plans import retail
from stratum.schemas import CUSTOMERS, EMPLOYEES, ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from stratum.sources.landing import conform

TS = datetime(2024, 1, 1, tzinfo=timezone.utc)
BUILD_TS = datetime(2024, 2, 1, tzinfo=timezone.utc)


def build():
    return F.lit(BUILD_TS).cast("timestamp")


def silver(spark, entity, rows):
    cols = [entity.columns[i] for i in range(len(rows[0]))] if rows else [entity.key]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {entity.schema[c].dataType.simpleString()}" for c in cols))
    df = conform(df, entity).withColumn("updated_timestamp", F.lit(TS).cast("timestamp"))
    return df.withColumn("synced_at", F.lit(TS).cast("timestamp")).withColumn(
        "processed_at", F.lit(TS).cast("timestamp")
    )


@pytest.fixture(scope="module")
def tables(spark):
    orders = silver(spark, ORDERS, [(1, 100, 1), (2, 999, 1), (3, 100, 2)])
    orders = orders.withColumn(
        "total_amount",
        F.when(F.col("order_id") == 1, 30).when(F.col("order_id") == 2, 5).otherwise(7).cast("decimal(12,2)"),
    )
    customers = silver(spark, CUSTOMERS, [(100,)])
    products = silver(spark, PRODUCTS, [(500,)])
    items = silver(spark, ORDER_ITEMS, [(1, 1, 500), (2, 1, 777), (3, 3, 500), (4, 4, 500)])
    employees = silver(spark, EMPLOYEES, [(10, 1), (11, 1)])
    stores = silver(spark, STORES, [(1,), (2,)])
    wide = retail.wide_orders(orders, customers, items, products, employees, stores, build())
    return dict(orders=orders, items=items, products=products, wide=wide)


def test_fan_out_row_counts(tables):
    wide = tables["wide"]
    assert len(wide.columns) == 58
    per_order = {r["order_id"]: r["count"] for r in wide.groupBy("order_id").count().collect()}
    assert per_order == {1: 4, 2: 2, 3: 1}
    assert wide.where(F.col("product_id").isNull() & (F.col("order_id") == 1)).count() == 2


def test_looked_up_ids_come_from_the_matched_side(tables):
    wide = tables["wide"]
    order2 = wide.where(F.col("order_id") == 2).collect()
    assert all(r["customer_id"] is None and r["order_item_id"] is None for r in order2)
    order3 = wide.where(F.col("order_id") == 3).collect()
    assert order3[0]["employee_id"] is None and order3[0]["store_id"] == 2


def test_facts_and_headers(tables):
    wide = tables["wide"]
    fact = retail.fact_orders(wide)
    headers = retail.order_headers(wide, build())
    items = retail.fact_order_items(tables["items"], build())
    per_order = retail.fact_orders_per_order(tables["orders"], build())
    assert (fact.count(), headers.count(), items.count()) == (7, 3, 4)
    assert fact.agg(F.sum("total_amount")).collect()[0][0] == 137
    assert per_order.agg(F.sum("total_amount")).collect()[0][0] == 42


def test_wide_checks(tables):
    wide = tables["wide"]
    ids = ["order_id", "product_id", "employee_id", "store_id", "order_item_id", "customer_id"]
    assert check_keys_present(wide, ids).count() == 5
    assert duplicate_values(wide, "employee_id").count() == 2
    items = retail.fact_order_items(tables["items"], build())
    assert check_relationships(items, "product_id", tables["products"], "product_id").count() == 1


def test_fan_out_join_is_broadcast(tables):
    plan = tables["wide"]._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


class FixedSilver:
    """Silver tables given directly, for the fan-out counts."""

    def __init__(self, tables):
        self.tables = tables

    def silver(self, entity):
        return self.tables[entity.name]


@pytest.fixture(scope="module")
def odd_tables(spark):
    # orders: 1 staffed with a line of a missing product, 2 unknown customer,
    # 3 unstaffed store, 4 no store, 5 staffed store whose staff has no id
    orders = silver(spark, ORDERS, [(1, 100, 1), (2, 999, 1), (3, 100, 2), (4, 100, None), (5, 100, 3)])
    orders = orders.withColumn("total_amount", (F.col("order_id") * 10).cast("decimal(12,2)"))
    tables = {
        "orders": orders,
        "customers": silver(spark, CUSTOMERS, [(100,)]),
        "products": silver(spark, PRODUCTS, [(500,)]),
        "order_items": silver(
            spark, ORDER_ITEMS,
            [(1, 1, 500), (2, 1, 777), (3, 3, 500), (4, 4, None), (5, 5, 500), (6, 5, 500), (7, 9, 500)],
        ),
        "employees": silver(spark, EMPLOYEES, [(10, 1), (11, 1), (None, 3), (12, 3), (13, None)]),
        "stores": silver(spark, STORES, [(1,), (2,)]),
    }
    wide = retail.wide_orders(
        tables["orders"], tables["customers"], tables["order_items"], tables["products"],
        tables["employees"], tables["stores"], build(),
    )
    return FixedSilver(tables), wide


def test_salted_lookup_equals_plain_join(spark):
    from stratum.operators.modeling import hot_keys, join_lookup, salted_lookup

    # made-up orders: customer 1 holds a third of them, 0 is unknown, NULL has none
    rows = [(i, None if i % 11 == 0 else (1 if i % 3 == 0 else i % 7)) for i in range(300)]
    left = spark.createDataFrame(rows, "order_id bigint, cust bigint")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 7)], "customer_id bigint, name string")
    hot = hot_keys(left, "cust", 0.2)
    assert 1 in hot
    salted = salted_lookup(left, dim, "cust", "customer_id", hot, buckets=4)
    plain = join_lookup(left, dim, "cust", "customer_id")
    cols = ["order_id", "cust", "customer_id", "name"]
    assert sorted(salted.select(*cols).collect(), key=str) == sorted(plain.select(*cols).collect(), key=str)


def test_wide_build_with_salting_matches(odd_tables):
    wh, wide = odd_tables
    t = wh.tables
    salted = retail.wide_orders(
        t["orders"], t["customers"], t["order_items"], t["products"], t["employees"],
        t["stores"], build(), salt_hot_keys=True,
    )
    assert salted.columns == wide.columns
    assert sorted(salted.collect(), key=str) == sorted(wide.collect(), key=str)


def test_wide_rows_are_read_without_whole_stage_code(tables, spark, tmp_path, capsys):
    tables["wide"].write.parquet(str(tmp_path / "wide"))
    stored = spark.read.parquet(str(tmp_path / "wide"))
    stored.explain()
    assert "*(" not in capsys.readouterr().out
    stored.select("order_id", "employee_id").explain()  # narrower reads keep it
    assert "*(" in capsys.readouterr().out
