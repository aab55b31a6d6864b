"""Each check is seen failing on known defects and passing on clean data."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from helpers import values
from stratum.operators.checks import (
    FrameCheck,
    RowCheck,
    check_accepted_range,
    check_expression,
    check_freshness,
    check_not_null,
    check_relationships,
    check_unique,
    duplicate_values,
    expression_failing,
    not_null_failing,
    run_suite,
)
from stratum.operators.explore import count_per_key, duplicate_keys, preview, row_count


def column(spark):
    return spark.createDataFrame([(1,), (1,), (None,), (None,), (0,), (-1,)], "x bigint")


def test_single_checks(spark):
    df = column(spark)
    parent = spark.createDataFrame([(1,)], "x bigint")
    assert check_not_null(df, "x").count() == 2
    assert values(check_unique(df, "x"), "x", "n") == [(1, 2)]
    assert duplicate_values(df, "x").count() == 2
    assert check_relationships(df, "x", parent, "x").count() == 2
    assert check_accepted_range(df, "x", min_value=0).count() == 1
    assert check_expression(df, "x >= 0").count() == 1


def test_suite_fuses_row_checks_and_reports_status(spark):
    df = column(spark)
    checks = [
        RowCheck("not_null_x", "t", lambda: not_null_failing("x")),
        RowCheck("positive_x", "t", lambda: expression_failing(F.col("x") >= 0), "warn"),
        FrameCheck("unique_x", "t", lambda t: check_unique(t["t"], "x")),
        RowCheck("small_x", "t", lambda: expression_failing(F.col("x") < 10)),
    ]
    report = values(run_suite(checks, {"t": df}), "check_name", "failures", "status")
    assert report == [
        ("not_null_x", 2, "error"),
        ("positive_x", 1, "warn"),
        ("small_x", 0, "pass"),
        ("unique_x", 1, "error"),
    ]


def test_freshness_grades(spark):
    now = datetime(2025, 1, 10, tzinfo=timezone.utc)
    fresh = spark.createDataFrame([(now - timedelta(hours=2),)], "ts timestamp")
    stale = spark.createDataFrame([(now - timedelta(hours=30),)], "ts timestamp")
    old = spark.createDataFrame([(now - timedelta(days=5),)], "ts timestamp")
    empty = spark.createDataFrame([(None,)], "ts timestamp")
    tables = {"fresh": fresh, "stale": stale, "old": old, "empty": empty}
    report = check_freshness(tables, "ts", now, timedelta(hours=24), timedelta(hours=48))
    got = values(report, "table_name", "age_seconds", "status")
    assert got == [
        ("empty", None, "error"),
        ("fresh", 7200, "pass"),
        ("old", 432000, "error"),
        ("stale", 108000, "warn"),
    ]
    assert check_freshness(tables, "ts", now) is None


def test_explore_helpers(spark):
    df = column(spark)
    assert row_count(df).collect()[0][0] == 6
    assert row_count(df, F.col("x") > 0).collect()[0][0] == 2
    assert duplicate_keys(df, "x").count() == 2
    per = count_per_key(df.withColumn("y", F.col("x")), "x", "y")
    assert values(per, "x", "n") == [(-1, 1), (0, 1), (1, 2), (None, 0)]
    assert preview(df, 3).count() == 3
