"""Silver tables stored in buckets: what a small batch writes, and what a stop leaves behind."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import day, values
from stratum.plans.jobs import SilverJob
from stratum.plans.retail import silver_table
from stratum.schemas import STORES
from stratum.sources.landing import conform
from stratum.sources.store import TableStore

COLS = ["store_id", "store_name", "updated_timestamp", "synced_at", "processed_at"]


def landed(spark, *runs):
    """Landed stores from made-up (id, name, cursor day) rows; list i is sync run i."""
    rows = [(k, name, day(c), day(1000 + i)) for i, run in enumerate(runs) for k, name, c in run]
    df = spark.createDataFrame(rows, "store_id bigint, store_name string, updated_timestamp timestamp, synced_at timestamp")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORES.schema if f.name not in df.columns]
    return conform(df.select("*", *missing), STORES)


def bucket_files(store):
    return {p.parent.name: p.name for p in Path(store.root, STORES.silver).glob("v=*/key_bucket=*/*.parquet")}


FIRST = [(1, "a", 1), (2, "b", 2), (11, "c", None), (25, "d", 3)]
SECOND = [(2, "b2", 5), (26, "e", 6), (11, "late", 2)]


def test_a_small_batch_leaves_other_buckets_unwritten(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    job = SilverJob(store, STORES, bucket_ids=10)
    job.run(landed(spark, FIRST))
    before = bucket_files(store)
    both = landed(spark, FIRST, SECOND)
    table = job.run(both)
    after = bucket_files(store)
    assert set(before) == set(after) == {"key_bucket=0", "key_bucket=1", "key_bucket=2"}
    assert {b for b in after if after[b] != before[b]} == {"key_bucket=0", "key_bucket=2"}
    assert values(table, *COLS) == values(silver_table(both, STORES), *COLS)
    # A sync of late rows alone moves the progress on and writes no bucket.
    late = landed(spark, FIRST, SECOND, [(1, "too late", 4)])
    assert values(job.run(late), *COLS) == values(table, *COLS)
    assert bucket_files(store) == after
    assert store.latest_commit(STORES.silver).version == 2


@pytest.mark.parametrize("stop", ["write", "_apply", "commit"])
def test_a_stop_at_any_step_is_made_good(spark, tmp_path, monkeypatch, stop):
    store = TableStore(spark, str(tmp_path / "store"))
    SilverJob(store, STORES, bucket_ids=10).run(landed(spark, FIRST))
    both = landed(spark, FIRST, SECOND)
    work = getattr(TableStore, stop)

    def stopped(self, *args, **kwargs):
        if stop == "write":
            work(self, *args, **kwargs)
        if stop != "commit" or args[0].table == STORES.silver:
            raise InterruptedError
        return work(self, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, stop, stopped)
        with pytest.raises(InterruptedError):
            SilverJob(store, STORES, bucket_ids=10).run(both)
    table = SilverJob(TableStore(spark, store.root), STORES, bucket_ids=10).run(both)
    assert values(table, *COLS) == values(silver_table(both, STORES), *COLS)


def test_a_full_refresh_recovers_late_rows_and_later_runs_go_on(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    job = SilverJob(store, STORES, bucket_ids=10)
    runs = [FIRST, SECOND + [(40, "late and new", 1)]]
    job.run(landed(spark, runs[0]))
    job.run(landed(spark, *runs))
    columns = ["record_id", "change", "old_updated_timestamp", "new_updated_timestamp"]
    found = job.refresh(landed(spark, *runs))
    assert values(found, *columns) == [(11, "advanced", None, day(2)), (40, "added", None, day(1))]
    assert job.refresh(landed(spark, *runs)).count() == 0
    runs.append([(40, "on time", 7), (1, "too late", 6)])
    names = values(job.run(landed(spark, *runs)), "store_id", "store_name")
    assert names == [(1, "a"), (2, "b2"), (11, "late"), (25, "d"), (26, "e"), (40, "on time")]


def test_a_full_refresh_of_nothing(spark, tmp_path):
    job = SilverJob(TableStore(spark, str(tmp_path / "store")), STORES)
    assert job.refresh(landed(spark, FIRST).limit(0)).count() == 0
    assert job.run(landed(spark, FIRST)).count() == len(FIRST)


def test_buckets_are_stored_compactly_by_full_and_by_small_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    job = SilverJob(store, STORES, bucket_ids=10)
    for runs in ([FIRST], [FIRST, SECOND]):
        job.run(landed(spark, *runs))
        assert all(name.endswith(".zstd.parquet") for name in bucket_files(store).values())
