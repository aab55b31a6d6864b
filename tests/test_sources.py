"""Sources and sinks: typed CSV, change capture, the versioned table store."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import utc, values
from stratum.schemas import EMPLOYEES, PRODUCTS
from stratum.sources.cdc import ChangeCapture, cdc_extract
from stratum.sources.csv import csv_typed_scan, write_csv_export
from stratum.sources.landing import read_landing, read_landing_files
from stratum.sources.store import TableStore

STAFF = StructType([EMPLOYEES.schema[c] for c in EMPLOYEES.columns[:10]])


def staff_rows(spark):
    # Made-up staff rows for the test: quotes, commas, accents, padding, NULL vs empty.
    rows = [
        (1, 1, 'Ann "Jo"', "O'Neil, Jr.", "", "Cashier", Decimal("1.50"), "Y"),
        (2, None, "  José ", "Łukasz", None, "Role, Senior", Decimal("-20.25"), None),
        (3, 97, "Zoë", "", "z@example.com", 'said "hi", left', Decimal("0.00"), "y"),
    ]
    ts = datetime(2025, 3, 4, 5, 6, 7, 891011, tzinfo=timezone.utc)
    data = [(*r[:7], ts, None, r[7]) for r in rows]
    return spark.createDataFrame(data, STAFF)


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = staff_rows(spark)
    path = str(tmp_path / "staff")
    write_csv_export(rows.coalesce(1), path)
    back = csv_typed_scan(spark, path, STAFF)
    cols = STAFF.fieldNames()
    assert values(back, *cols) == values(rows, *cols)


def test_csv_rejects_a_bad_value(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(STAFF.fieldNames())
    path.write_text(f"{header}\n1,not-a-number,a,b,c,d,1.00,,,Y\n")
    with pytest.raises(Exception):
        csv_typed_scan(spark, str(path), STAFF).collect()


def test_cdc_window_and_checkpoint(spark, sf0001):
    source = read_landing(spark, sf0001, "orders").drop("synced_at")
    lo = datetime(2025, 6, 1, tzinfo=timezone.utc)
    hi = datetime(2025, 6, 8, tzinfo=timezone.utc)
    out = cdc_extract(source, lo, hi)
    rows = out.collect()
    assert all(lo < utc(r["updated_timestamp"]) <= hi for r in rows)
    if rows:
        assert {r["new_checkpoint"] for r in rows} == {max(r["updated_timestamp"] for r in rows)}
    assert out.count() == cdc_extract(source, lo, hi).count()


def test_capture_takes_each_change_once(spark, sf0001, tmp_path):
    source = read_landing(spark, sf0001, PRODUCTS).drop("synced_at").distinct()
    capture = ChangeCapture(spark, str(tmp_path / "state"))
    landing = str(tmp_path / "landing")
    polls = [datetime(2025, m, 1, 11, tzinfo=timezone.utc) for m in (1, 4, 7, 10)]
    total = sum(capture.run(source, PRODUCTS, landing, upper=p) for p in polls)
    expected = source.where(F.col("updated_timestamp") <= F.lit(polls[-1])).count()
    assert total == expected
    landed = read_landing_files(spark, landing, PRODUCTS)
    assert landed.count() == landed.distinct().count() == expected
    # the checkpoint keeps microseconds
    newest = source.where(F.col("updated_timestamp") <= F.lit(polls[-1])).agg(
        F.max("updated_timestamp")
    ).collect()[0][0]
    assert utc(capture.stored_checkpoint(PRODUCTS)) == utc(newest)


def test_store_versions_and_marks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.latest_commit("t") is None and store.read("t") is None
    ts = datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, ts), (2, None)], "k bigint, updated_timestamp timestamp")
    first = store.write("t", df, last_run=ts, mark_column="updated_timestamp")
    assert (first.version, first.rows) == (0, 2)
    commit = store.latest_commit("t")
    assert utc(commit.mark) == ts and utc(commit.last_run) == ts
    store.write("t", df.limit(1), mark_column="updated_timestamp")
    assert store.latest_commit("t").version == 1
    assert store.read("t").count() == 1 and store.read("t", 0).count() == 2


@pytest.mark.parametrize("salary", ["oops", "1.239"])
def test_csv_rejects_a_bad_value_in_a_column_not_read(spark, tmp_path, salary):
    path = tmp_path / "staff.csv"
    path.write_text(f"employee_id,salary\n1,1.20\n2,{salary}\n")
    staff = csv_typed_scan(spark, str(path), StructType.fromDDL("employee_id bigint, salary decimal(10,2)"))
    with pytest.raises(Exception, match="MALFORMED_RECORD|does not fit"):
        staff.select("employee_id").collect()
    with pytest.raises(Exception, match="MALFORMED_RECORD|does not fit"):
        staff.count()


def test_table_queries_write_what_they_return(spark, sf0001, tmp_path):
    from stratum.plans import queries
    from stratum.sources.store import TableStore

    root = str(tmp_path / "tables")
    store = TableStore(spark, root)
    returned = queries.dim_stores(spark, sf0001, root=root)
    assert sorted(returned.collect()) == sorted(store.read("dim_stores").collect())
    first = queries.snapshot_stores(spark, sf0001, root=root).count()
    assert queries.snapshot_stores(spark, sf0001, root=root).count() == first
    assert len(store.commits("snapshot_stores")) == 1
    captured = queries.bronze_cdc_extract(spark, sf0001, root=root).count()
    assert captured > 0
    assert queries.bronze_cdc_extract(spark, sf0001, root=root).count() == captured


def test_digests_tell_microseconds_apart(spark):
    from stratum.streaming.quality import row_digest

    rows = spark.sql("SELECT timestamp_micros(id) AS t FROM range(5)")
    assert rows.select(row_digest(["t"])).distinct().count() == 5
