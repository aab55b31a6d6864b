"""Upsert rules: mark filter, newest row per key, replace or insert, no delete."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpers import day, kv_runs, utc, values
from stratum.operators.incremental import (
    apply_batch,
    high_water_mark,
    incremental_filter,
    latest_per_key,
    newest_first,
    replay_upsert,
    upsert,
)

FIRST = [(1, "a", 1), (2, "b", 2), (3, "c", None)]
SECOND = [(1, "a2", 3), (2, "b2", 5), (2, "b3", 6), (4, "d", 2), (5, "e", 1), (6, "f", 4), (7, "g", None)]


def run_by_run(landed: DataFrame, key: str = "k") -> DataFrame:
    table = None
    for (run,) in sorted(landed.select("synced_at").distinct().collect()):
        batch = landed.where(F.col("synced_at") == F.lit(run))
        table = apply_batch(table, batch, key, F.col("synced_at"))
        table = table.cache()
    return table


def test_first_load_keeps_null_cursors(spark):
    landed = kv_runs(spark, [FIRST])
    table = replay_upsert(landed, "k")
    assert values(table, "k", "v") == [(1, "a"), (2, "b"), (3, "c")]
    assert utc(table.select(high_water_mark(table)).collect()[0][0]) == day(2)


def test_second_batch_follows_the_mark(spark):
    landed = kv_runs(spark, [FIRST, SECOND])
    table = replay_upsert(landed, "k")
    assert values(table, "k", "v") == [(1, "a2"), (2, "b3"), (3, "c"), (6, "f")]
    # key 3 was not touched, so it keeps the first run's stamp
    stamps = dict(values(table, "k", "processed_at"))
    assert stamps[3] == day(1000) and stamps[1] == day(1001)


def test_third_run_changes_nothing(spark):
    two = replay_upsert(kv_runs(spark, [FIRST, SECOND]), "k")
    again = replay_upsert(kv_runs(spark, [SECOND]), "k", previous=two)
    assert values(again, "k", "v", "processed_at") == values(two, "k", "v", "processed_at")


def test_replay_equals_run_by_run(spark):
    landed = kv_runs(spark, [FIRST, SECOND, [(3, "c2", 7), (1, "a3", 7), (1, "a4", 6)]])
    assert values(replay_upsert(landed, "k"), "k", "v", "updated_timestamp") == values(
        run_by_run(landed), "k", "v", "updated_timestamp"
    )


def test_resume_from_previous_equals_single_replay(spark):
    runs = [FIRST, SECOND, [(3, "c2", 7), (8, "h", 3)], [(8, "h2", 9)]]
    whole = replay_upsert(kv_runs(spark, runs), "k")
    landed = kv_runs(spark, runs)
    head = replay_upsert(landed.where(F.col("synced_at") <= F.lit(day(1001))), "k")
    tail = landed.where(F.col("synced_at") > F.lit(day(1001)))
    resumed = replay_upsert(tail, "k", previous=head)
    cols = ("k", "v", "updated_timestamp", "processed_at")
    assert values(resumed, *cols) == values(whole, *cols)


def test_null_keys_match_null_safely(spark):
    target = spark.createDataFrame([(None, "old"), (1, "x")], "k bigint, v string")
    batch = spark.createDataFrame([(None, "new")], "k bigint, v string")
    result = upsert(target, batch, "k")
    assert sorted(result.collect(), key=str) == sorted(
        [(None, "new"), (1, "x")], key=str
    )


def test_incremental_filter_is_strict_and_skips_first_load(spark):
    source = kv_runs(spark, [[(1, "a", 1), (2, "b", 2), (3, "c", None)]])
    target = kv_runs(spark, [[(9, "z", 2)]])
    assert values(incremental_filter(source, None), "k") == [(1,), (2,), (3,)]
    assert incremental_filter(source, target).count() == 0


def test_latest_per_key_null_cursor_lowest(spark):
    df = kv_runs(spark, [[(1, "a", None), (1, "b", 1), (2, "c", None)]])
    top = latest_per_key(df, ["k"], newest_first())
    assert values(top, "k", "v") == [(1, "b"), (2, "c")]


runs_strategy = st.lists(
    st.lists(
        st.tuples(
            st.integers(0, 4),
            st.sampled_from(["p", "q", "r"]),
            st.one_of(st.none(), st.integers(0, 6)),
        ),
        min_size=0,
        max_size=5,
    ),
    min_size=1,
    max_size=3,
)


@settings(max_examples=12, deadline=None)
@given(runs=runs_strategy)
def test_replay_matches_run_by_run_on_random_runs(spark, runs):
    runs = [r for r in runs if r] or [[(0, "p", 0)]]
    landed = kv_runs(spark, runs)
    expected = values(run_by_run(landed), "k", "v", "updated_timestamp")
    assert values(replay_upsert(landed, "k"), "k", "v", "updated_timestamp") == expected



def test_marks_across_runs_within_one_day(spark):
    from datetime import timedelta

    from helpers import KV_SCHEMA

    # five runs: three in one day, two on the next
    times = [day(10), day(10) + timedelta(hours=1), day(10) + timedelta(hours=5), day(11), day(11) + timedelta(hours=2)]
    runs = [
        [(1, "a", 1), (2, "b", 3)],
        [(1, "a2", 2), (2, "b2", 3), (3, "c", 1)],
        [(3, "c2", 4), (1, "a3", 3)],
        [(2, "b3", 4), (4, "d", 5)],
        [(4, "d2", 5), (1, "a4", 6)],
    ]
    rows = [(k, v, day(c), times[i]) for i, run in enumerate(runs) for k, v, c in run]
    landed = spark.createDataFrame(rows, KV_SCHEMA)
    expected = values(run_by_run(landed), "k", "v", "updated_timestamp")
    assert values(replay_upsert(landed, "k"), "k", "v", "updated_timestamp") == expected
    from stratum.operators.incremental import MARK, sync_runs

    marks = [utc(r[MARK]) for r in sorted(sync_runs(landed).collect(), key=lambda r: r["synced_at"])]
    assert marks[1:] == [day(3), day(3), day(4), day(5)]


def test_cursor_ordered_batches_equal_one_full_load(spark):
    import random

    rng = random.Random(3)
    # made-up changes with distinct cursors, cut into runs in cursor order
    changes = sorted(
        ((rng.randint(1, 15), f"v{i}", c) for i, c in enumerate(rng.sample(range(1, 400), 120))),
        key=lambda r: r[2],
    )
    runs = [changes[i : i + 17] for i in range(0, len(changes), 17)]
    landed = kv_runs(spark, runs)
    full = latest_per_key(landed, ["k"], newest_first())
    cols = ("k", "v", "updated_timestamp")
    assert values(replay_upsert(landed, "k"), *cols) == values(full, *cols)
