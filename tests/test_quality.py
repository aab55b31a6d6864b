"""Landing measures against brute-force Python over the same rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import kv_runs, values
from stratum.operators.landing_quality import (
    approx_distinct,
    approx_lag_quantiles,
    landed_key_repeats,
    replayed_rows,
    skipped_rows,
)
from stratum.plans import queries
from stratum.schemas import ORDER_ITEMS
from stratum.sources.landing import read_landing

RUNS = [
    [(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "c", 2)],
    [(1, "a", 1), (4, "d", 3), (2, "b", None), (5, "e", 1)],
    [(4, "d", 3), (4, "d", 3), (6, None, None)],
]


def test_replays_match_brute_force(spark):
    landed = kv_runs(spark, RUNS)
    seen = set()
    expected = {}
    for i, run in enumerate(RUNS):
        replays = 0
        for row in run:
            if row in seen:
                replays += 1
            seen.add(row)
        if replays:
            expected[i] = (len(run), replays)
    got = {r["synced_at"]: (r["rows"], r["replays"]) for r in replayed_rows(landed).collect()}
    assert sorted(got.values()) == sorted(expected.values())


def test_key_repeats_count_null_as_one_version(spark):
    landed = kv_runs(spark, RUNS)
    got = values(landed_key_repeats(landed, "k"), "record_id", "n", "versions")
    by_key = defaultdict(list)
    for run in RUNS:
        for k, _v, c in run:
            by_key[k].append(c)
    expected = sorted((k, len(cs), len(set(cs))) for k, cs in by_key.items() if len(cs) > 1)
    assert got == expected


def test_skipped_rows_reasons(spark):
    landed = kv_runs(spark, RUNS)
    got = values(skipped_rows(landed, "k"), "record_id", "reason")
    # run 2: marks 2 -> (1,a,1) late, (2,b,NULL) null, (5,e,1) late; run 3: mark 3
    assert got == [
        (1, "not_after_mark"), (2, "null_cursor"), (4, "not_after_mark"),
        (4, "not_after_mark"), (5, "not_after_mark"), (6, "null_cursor"),
    ]


def test_approx_distinct_within_five_percent(spark, sf001):
    landed = read_landing(spark, sf001, ORDER_ITEMS)
    cols = ["order_item_id", "order_id", "product_id"]
    got = {r["column_name"]: r for r in approx_distinct(landed, cols).collect()}
    exact = landed.agg(*[F.count_distinct(c).alias(c) for c in cols]).collect()[0]
    for c in cols:
        assert abs(got[c]["approx_distinct"] - exact[c]) <= 0.05 * exact[c]
        assert got[c]["rows"] == landed.count()


def test_lag_quantiles_rank_error_within_one_percent(spark, sf001):
    landed = read_landing(spark, sf001, ORDER_ITEMS)
    row = approx_lag_quantiles(landed, queries.INITIAL_COPY).collect()[0]
    lags = sorted(
        (r["synced_at"] - r["updated_timestamp"]).total_seconds()
        for r in landed.where(
            F.col("updated_timestamp").isNotNull() & (F.col("synced_at") > F.lit(queries.INITIAL_COPY))
        ).collect()
    )
    n = len(lags)
    assert row["n"] == n
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = row[name]
        below = sum(1 for x in lags if x < value)
        at_or_below = sum(1 for x in lags if x <= value)
        target = q * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


@pytest.mark.parametrize("name", ["approx_distinct_keys", "approx_sync_lag_quantiles"])
def test_registered_estimates_cover_every_table(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    tables = Counter(r["table_name"] for r in df.collect())
    assert set(tables) == {"customers", "stores", "products", "employees", "orders", "order_items"}
