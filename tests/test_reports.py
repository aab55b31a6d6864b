"""Hand-worked cases of the sales report, missed syncs and history intervals."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from stratum.operators.history import interval_problems
from stratum.operators.landing_quality import approx_lag_quantiles, missed_sync_days
from stratum.plans.retail import monthly_sales


def at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_monthly_sales_count_every_line_once(spark):
    items = spark.createDataFrame(
        [(1, 7, 2, Decimal(4)), (1, 8, 1, Decimal(3)), (1, 8, None, None), (2, 7, -1, Decimal(-2)), (9, 7, 1, Decimal(2)), (None, None, 5, Decimal(1))],
        "order_id bigint, product_id bigint, quantity int, line_amount decimal(12,2)",
    )
    orders = spark.createDataFrame(
        [(1, at(2025, 1, 31, 23, 59), 5), (2, at(2025, 1, 1), 5), (3, at(2025, 2, 1), 5)],
        "order_id bigint, order_timestamp timestamp, store_id bigint",
    )
    products = spark.createDataFrame([(7, " Food"), (8, "food ")], "product_id bigint, category string")
    rows = {tuple(r[:3]): tuple(r[3:]) for r in monthly_sales(items, orders, products).collect()}
    assert rows == {
        (date(2025, 1, 1), 5, "food"): (4, 2, 2, Decimal(5)),
        (None, None, "food"): (1, 1, 1, Decimal(2)),
        (None, None, None): (1, 0, 5, Decimal(1)),
    }


def test_missed_syncs_over_a_gap_of_days(spark):
    rows = [
        (at(2025, 3, 1, 11), at(2025, 3, 1, 9)),
        (at(2025, 3, 4, 11), at(2025, 3, 1, 11)),
        (at(2025, 3, 4, 11), at(2025, 3, 2, 11)),
        (at(2025, 3, 4, 11), at(2025, 3, 2, 11, 0, 1)),
        (at(2025, 3, 4, 11), at(2025, 3, 2, 11, 0, 1)),
        (at(2025, 3, 4, 11), at(2025, 3, 3, 12)),
        (at(2025, 3, 4, 11), None),
        (at(2025, 3, 5, 11), at(2025, 3, 2, 9)),
    ]
    landed = spark.createDataFrame(rows, "synced_at timestamp, updated_timestamp timestamp")
    found = sorted((r["missed_day"], r["delayed_rows"]) for r in missed_sync_days(landed).collect())
    assert found == [(date(2025, 3, 2), 1), (date(2025, 3, 3), 2)]
    assert missed_sync_days(landed.limit(0)).count() == 0
    assert missed_sync_days(landed.limit(1)).count() == 0


def test_a_version_without_an_end_is_not_open(spark):
    history = spark.createDataFrame(
        [(1, at(2025, 1, 1), None), (2, at(2025, 1, 1), at(9999, 12, 31))], "k bigint, valid_from timestamp, valid_to timestamp"
    )
    assert [tuple(r) for r in interval_problems(history, "k").collect()] == [(1, "open_count")]


def test_lag_leaves_out_the_initial_copy_only(spark):
    rows = [(at(2025, 1, 2, 11), at(2025, 1, 2, 10)), (at(2025, 1, 1, 11), at(2020, 1, 1)), (at(2025, 1, 3, 11), None)]
    landed = spark.createDataFrame(rows, "synced_at timestamp, updated_timestamp timestamp")
    assert tuple(approx_lag_quantiles(landed, at(2025, 1, 1, 11)).collect()[0]) == (1, 3600.0, 3600.0, 3600.0)
    assert approx_lag_quantiles(landed.limit(1), at(2025, 1, 1, 11)).collect()[0]["n"] == 1
