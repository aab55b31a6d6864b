"""Type-2 history: versions on advancing cursors, half-open intervals, no gaps."""

from pyspark.sql import functions as F

from helpers import day, kv_runs, values
from stratum.functions.columns import SENTINEL
from stratum.operators.history import (
    active_versions,
    as_of,
    change_log_history,
    changed_keys,
    interval_problems,
    scd2_apply,
    scd2_initial,
    scd2_replay,
)

RUNS = [
    [(1, "a", 1), (2, "b", 1), (3, "c", 1)],
    [(1, "a2", 5), (2, "b2", 1), (4, "d", 4)],
    [(1, "a2", 9), (2, "b3", 0)],
]
EXPECTED = [
    (1, "a", day(1), day(5)),
    (1, "a2", day(5), day(9)),
    (1, "a2", day(9), SENTINEL),
    (2, "b", day(1), SENTINEL),
    (3, "c", day(1), SENTINEL),
    (4, "d", day(4), SENTINEL),
]


def snapshot_each_run(spark, runs):
    """History built the slow way: one snapshot of the observed state per run."""
    history = None
    for i, run in enumerate(runs):
        current = kv_runs(spark, [run]).drop("synced_at").withColumn(
            "processed_at", F.lit(day(1000 + i)).cast("timestamp")
        )
        history = (
            scd2_initial(current, "k") if history is None else scd2_apply(history, current, "k")
        ).cache()
    return history


def test_hand_worked_history(spark):
    history = snapshot_each_run(spark, RUNS)
    assert values(history, "k", "v", "valid_from", "valid_to") == EXPECTED


def test_rerun_on_unchanged_state_adds_nothing(spark):
    history = snapshot_each_run(spark, RUNS)
    again = snapshot_each_run(spark, RUNS + [RUNS[-1]])
    assert values(again, "k", "v", "valid_from", "valid_to") == values(
        history, "k", "v", "valid_from", "valid_to"
    )


def test_replay_equals_snapshot_per_run_when_state_is_the_upsert(spark):
    # Snapshotting the landed state of each run through the upsert rules, all at once.
    runs = [
        [(1, "a", 1), (2, "b", 1), (3, "c", None)],
        [(1, "a2", 5), (4, "d", 4), (3, "c2", 6)],
        [(1, "a3", 9), (2, "b3", 0), (4, "d2", 8)],
    ]
    replayed = scd2_replay(kv_runs(spark, runs), "k")
    got = values(replayed, "k", "v", "valid_from", "valid_to")
    assert got == [
        (1, "a", day(1), day(5)),
        (1, "a2", day(5), day(9)),
        (1, "a3", day(9), SENTINEL),
        (2, "b", day(1), SENTINEL),
        # a NULL first cursor is never "older", so key 3 keeps one version
        (3, "c", None, SENTINEL),
        (4, "d", day(4), day(8)),
        (4, "d2", day(8), SENTINEL),
    ]
    assert interval_problems(replayed, "k").count() == 0
    ids = [r["scd_id"] for r in replayed.collect()]
    assert len(set(ids)) == len(ids)


def test_interval_problems_are_found(spark):
    bad = spark.createDataFrame(
        [
            (1, day(1), day(5)),
            (1, day(4), SENTINEL),
            (2, day(1), day(2)),
            (2, day(3), SENTINEL),
            (3, day(1), day(2)),
        ],
        "k bigint, valid_from timestamp, valid_to timestamp",
    )
    found = values(interval_problems(bad, "k"), "record_id", "problem")
    assert found == [(1, "overlap"), (2, "gap"), (3, "open_count")]


def test_active_changed_and_as_of(spark):
    history = snapshot_each_run(spark, RUNS).withColumn(
        "is_active", F.when(F.col("v") == "a", "Y").when(F.col("v") == "b", "y").otherwise("N")
    )
    assert values(active_versions(history), "k", "v") == [(1, "a")]
    assert values(changed_keys(history, "k"), "k", "versions") == [(1, 3)]
    assert values(as_of(history, day(5)), "k", "v") == [(1, "a2"), (2, "b"), (3, "c"), (4, "d")]


def test_change_log_history_orders_by_cursor_not_arrival(spark):
    landed = kv_runs(
        spark,
        [[(1, "a", 1)], [(1, "c", 3)], [(1, "b", 2), (1, "c-again", 3)], [(1, "x", None)]],
    )
    got = values(change_log_history(landed, "k"), "k", "v", "valid_from", "valid_to")
    assert got == [
        (1, "a", day(1), day(2)),
        (1, "b", day(2), day(3)),
        (1, "c-again", day(3), SENTINEL),
    ]
