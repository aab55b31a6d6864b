"""Streaming jobs end where the batch replay ends, however syncs are batched."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import values
from stratum.operators.history import scd2_replay
from stratum.plans.retail import silver_table
from stratum.schemas import CUSTOMERS, ORDERS
from stratum.sources.landing import read_landing
from stratum.sources.store import TableStore
from stratum.streaming.quality import LandingQuality
from stratum.streaming.silver import landing_stream, run_to_end


def sync_files(spark, sf0001, entity, folder, files=12):
    """The landed rows as files of whole syncs, modification times in sync order."""
    landed = read_landing(spark, sf0001, entity)
    landed.repartitionByRange(files, "synced_at").write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    base = datetime(2025, 1, 1, tzinfo=timezone.utc).timestamp()
    for i, name in enumerate(parts):
        os.utime(os.path.join(folder, name), (base + i, base + i))
    return landed


@pytest.mark.parametrize("per_batch", [1, 5])
def test_stream_silver_equals_replay(spark, sf0001, tmp_path, per_batch):
    folder = str(tmp_path / "landing")
    landed = sync_files(spark, sf0001, ORDERS, folder)
    root = str(tmp_path / "state")
    job = run_to_end(spark, folder, ORDERS, root, per_batch)
    cols = [c for c in ORDERS.columns]
    assert values(job.table(), *cols) == values(silver_table(landed, ORDERS), *cols)
    versions = len(TableStore(spark, root).commits(ORDERS.silver))
    # a restart with the same checkpoint applies nothing twice
    again = run_to_end(spark, folder, ORDERS, root, per_batch)
    assert len(TableStore(spark, root).commits(ORDERS.silver)) == versions
    assert values(again.table(), *cols) == values(silver_table(landed, ORDERS), *cols)


def test_a_sync_of_many_files_is_applied_whole(spark, tmp_path):
    """Batches end inside syncs; the second sync's late row is still skipped."""
    from helpers import day
    from stratum.schemas import STORES
    from stratum.streaming.silver import StreamingSilver

    def row(store, name, cursor, run):
        return (store, name, None, None, None, None, day(cursor), "Y", day(run))

    rows = [
        row(1, "a", 5, 100), row(2, "b", None, 100), row(2, "c", 3, 100), row(3, "d", 2, 100),
        row(1, "e", 9, 101), row(3, "f", 7, 101), row(2, "late", 4, 101), row(1, "g", 8, 101),
        row(2, "h", 12, 102), row(3, "i", 11, 102),
    ]
    frame = spark.createDataFrame(rows, STORES.schema)
    store = TableStore(spark, str(tmp_path / "state"))
    job = StreamingSilver(store, STORES, with_history=True)
    for i, (start, end) in enumerate([(0, 2), (2, 5), (5, 10)]):
        job.process(spark.createDataFrame(rows[start:end], STORES.schema), i)
    cols = STORES.columns
    expected = values(silver_table(frame, STORES), *cols)
    assert values(job.table(), *cols) == expected
    assert [(r[0], r[1]) for r in expected] == [(1, "e"), (2, "h"), (3, "i")]
    job.process(spark.createDataFrame(rows[-2:], STORES.schema), 2)  # rows read again
    assert values(job.table(), *cols) == expected
    still_open = job.history().where("valid_to > '9999-01-01'")
    assert sorted(r.store_id for r in still_open.collect()) == [1, 2, 3]


def test_stream_history_equals_replay(spark, sf0001, tmp_path):
    folder = str(tmp_path / "landing")
    landed = sync_files(spark, sf0001, CUSTOMERS, folder)
    job = run_to_end(spark, folder, CUSTOMERS, str(tmp_path / "state"), 4, with_history=True)
    cols = ["customer_id", "first_name", "updated_timestamp", "valid_from", "valid_to"]
    assert values(job.history(), *cols) == values(scd2_replay(landed, "customer_id"), *cols)


def test_landing_quality_independent_of_batching(spark, sf0001, tmp_path):
    folder = str(tmp_path / "landing")
    sync_files(spark, sf0001, ORDERS, folder)
    results = []
    for per_batch in (1, 6):
        root = str(tmp_path / f"quality{per_batch}")
        job = LandingQuality(TableStore(spark, root), ORDERS)
        stream = landing_stream(spark, folder, ORDERS, per_batch)
        job.start(stream, f"{root}/_checkpoint").awaitTermination()
        results.append(values(job.metrics(), "synced_at", "rows", "null_cursor", "behind_mark", "replays"))
    assert results[0] == results[1]
    landed = read_landing(spark, sf0001, ORDERS)
    assert sum(r[1] for r in results[0]) == landed.count()
    assert sum(r[2] for r in results[0]) == landed.where(F.col("updated_timestamp").isNull()).count()
    assert sum(r[4] for r in results[0]) == landed.count() - landed.drop("synced_at").distinct().count()


def test_a_split_sync_is_measured_whole(spark, tmp_path):
    """Sync 1 arrives in three batches, one of which is retried, and sync 2 comes along with its end."""
    from helpers import KV_SCHEMA, day

    first = [(1, "a", day(1), day(100)), (2, "b", None, day(100))]
    rest = [
        [(3, "c", day(3), day(101)), (1, "a", day(1), day(101))],
        [(4, "d", day(9), day(101)), (3, "c", day(3), day(101)), (5, "e", None, day(101))],
        [(6, "f", day(1), day(101)), (7, "g", day(9), day(102)), (8, "h", day(10), day(102))],
    ]
    frame = lambda rows: spark.createDataFrame(rows, KV_SCHEMA)
    found = []
    for batches in ([first, *rest], [first + rest[0] + rest[1] + rest[2]]):
        job = LandingQuality(TableStore(spark, str(tmp_path / f"quality{len(batches)}")), ORDERS)
        for number, rows in enumerate(batches):
            job.process(frame(rows), number)
            job.process(frame(rows), number)
        found.append(values(job.metrics(), "synced_at", "rows", "null_cursor", "behind_mark", "replays"))
    assert found[0] == found[1] == [(day(100), 2, 1, 0, 0), (day(101), 6, 1, 2, 2), (day(102), 2, 0, 1, 0)]


def test_rows_are_digested_once_for_state_and_metrics(spark, tmp_path, monkeypatch):
    from helpers import KV_SCHEMA, day
    from stratum.streaming import quality

    digests = []
    digest = quality.row_digest
    monkeypatch.setattr(quality, "row_digest", lambda columns: digests.append(columns) or digest(columns))
    job = LandingQuality(TableStore(spark, str(tmp_path / "quality")), ORDERS)
    job.process(spark.createDataFrame([(1, "a", day(1), day(100))] * 3 + [(2, "b", None, day(100))], KV_SCHEMA), 0)
    assert len(digests) == 1
    assert values(job.store.read(job.seen_table), quality.COPIES) == [(1,), (3,)]
    assert values(job.metrics(), "rows", "replays") == [(4, 2)]


def test_capture_stream_polls_each_change_once(spark, sf0001, tmp_path):
    import time

    from stratum.schemas import PRODUCTS, STORES
    from stratum.sources.landing import read_landing_files
    from stratum.streaming.capture import StreamingChangeCapture

    sources = {
        e: (lambda e=e: read_landing(spark, sf0001, e).drop("synced_at").distinct())
        for e in (STORES, PRODUCTS)
    }
    landing = str(tmp_path / "landing")
    capture = StreamingChangeCapture(spark, sources, landing, str(tmp_path / "state"))
    query = capture.start(str(tmp_path / "checkpoint"), interval="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and len(query.recentProgress) < 3:
            time.sleep(1)
    finally:
        query.stop()
    assert len(query.recentProgress) >= 2
    for entity, source in sources.items():
        landed = read_landing_files(spark, f"{landing}/{entity.landing}.parquet", entity)
        expected = source().count()
        # the first poll copies every row, later ones find nothing new
        assert landed.count() == landed.drop("synced_at").distinct().count() == expected
