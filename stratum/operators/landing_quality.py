"""Measurements of the landing layer: repeats, replays, skipped rows, delays.

Every function here works per landing table and returns small per-key or
per-sync frames; the heavy lifting is partial (map-side) aggregation, so a hot
key or a large sync does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import as_column
from stratum.operators.history import run_states
from stratum.operators.incremental import (
    MARK,
    MARK_AFTER,
    kept_condition,
    sync_runs,
    with_run_marks,
)
from stratum.schemas import CURSOR, RUN


def landed_key_repeats(landed: DataFrame, key: str, cursor: str = CURSOR) -> DataFrame:
    """Keys landed on more than one row: n rows, and the number of distinct
    cursor values among them with NULL counted as one value."""
    return (
        landed.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            (
                F.count_distinct(cursor)
                + F.max(F.col(cursor).isNull().cast("int"))
            ).alias("versions"),
        )
        .where(F.col("n") > 1)
        .select(F.col(key).alias("record_id"), "n", F.col("versions").cast("bigint"))
    )


def replayed_rows(landed: DataFrame, run: str = RUN) -> DataFrame:
    """Per sync with replays: its rows and its replay rows.

    A replay is a row equal on every column but ``run`` (NULLs equal) to a row
    of the same or an earlier sync that sorts before it, so the earliest copy
    of each distinct row is the original and every other copy is a replay.
    Per sync that is its row count minus the distinct rows it landed first:
    one aggregation over distinct rows (combined map-side, so a row copied many
    times ships once per map task) and two per-sync counts.
    """
    cols = [c for c in landed.columns if c != run]
    rows = landed.groupBy(run).agg(F.count(F.lit(1)).alias("rows"))
    firsts = (
        landed.groupBy(*cols)
        .agg(F.min(run).alias("__first_sync"))
        .groupBy("__first_sync")
        .agg(F.count(F.lit(1)).alias("__originals"))
    )
    joined = rows.join(firsts, rows[run] == firsts["__first_sync"], "left")
    return joined.select(
        run,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.coalesce(F.col("__originals"), F.lit(0))).cast("bigint").alias("replays"),
    ).where(F.col("replays") > 0)


def skipped_rows(landed: DataFrame, key: str, cursor: str = CURSOR, run: str = RUN) -> DataFrame:
    """Landed rows a later run's mark filter dropped, with the reason and mark."""
    marked = with_run_marks(landed, cursor, run)
    return marked.where(~kept_condition(cursor)).select(
        F.col(key).alias("record_id"),
        cursor,
        run,
        F.col(MARK).alias("mark"),
        F.when(F.col(cursor).isNull(), F.lit("null_cursor"))
        .otherwise(F.lit("not_after_mark"))
        .alias("reason"),
    )


def run_metrics(landed: DataFrame, key: str, cursor: str = CURSOR, run: str = RUN) -> DataFrame:
    """Per sync run: rows read, rows skipped, keys inserted, keys replaced, mark after.

    All three inputs are per-run frames (bounded by the number of syncs), so the
    joins between them are small.
    """
    marked = with_run_marks(landed, cursor, run)
    read = marked.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~kept_condition(cursor)).alias("rows_skipped"),
    )
    states = run_states(landed, key, cursor, run)
    first_write = F.lag(run).over(Window.partitionBy(key).orderBy(run)).isNull()
    written = (
        states.select(run, first_write.alias("__new"))
        .groupBy(run)
        .agg(
            F.count_if(F.col("__new")).alias("inserted"),
            F.count_if(~F.col("__new")).alias("replaced"),
        )
    )
    marks = sync_runs(landed, cursor, run).select(run, F.col(MARK_AFTER).alias("mark_after"))
    return (
        read.join(written, run, "left")
        .join(marks, run, "left")
        .select(
            run,
            F.col("rows_read").cast("bigint"),
            F.col("rows_skipped").cast("bigint"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced"),
            "mark_after",
        )
    )


def approx_distinct(landed: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column (HyperLogLog++), one scan."""
    agg = landed.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.approx_count_distinct(c, rsd).alias(f"__d{i}") for i, c in enumerate(columns)],
    )
    entries = ", ".join(f"'{c}', __d{i}" for i, c in enumerate(columns))
    return agg.selectExpr(
        f"stack({len(columns)}, {entries}) as (column_name, approx_distinct)", "__rows"
    ).select(
        "column_name",
        F.col("approx_distinct").cast("bigint"),
        F.col("__rows").cast("bigint").alias("rows"),
    )


def sync_lag_seconds(cursor: str = CURSOR, run: str = RUN) -> Column:
    return (F.unix_micros(F.col(run)) - F.unix_micros(F.col(cursor))) / F.lit(1_000_000.0)


def approx_lag_quantiles(
    landed: DataFrame,
    initial_copy: object,
    cursor: str = CURSOR,
    run: str = RUN,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of landing delay (sync time minus change time).

    The sync at ``initial_copy`` copied records of any age, so its rows are not
    delays and are left out. Rank error is at most ``1/accuracy`` of the row count.
    """
    rows = landed.where(F.col(cursor).isNotNull() & (F.col(run) > as_column(initial_copy)))
    q = F.percentile_approx(sync_lag_seconds(cursor, run), list(quantiles), accuracy)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(
        F.col("n").cast("bigint"),
        *[F.col("__q")[i].cast("double").alias(name) for i, name in enumerate(names)],
    )


def missed_sync_days(landed: DataFrame, hour: int = 11, cursor: str = CURSOR, run: str = RUN) -> DataFrame:
    """Days without the sync planned at ``hour``: ``missed_day, next_sync, delayed_rows``.

    ``landed`` has the sync time and cursor of the rows of all tables. A day counts
    from the first to the last sync if nothing landed on it. ``delayed_rows`` are
    the changes that the missed sync would have copied and ``next_sync`` did.
    """
    # A change belongs to the first planned sync at or after it.
    planned = F.to_date(F.col(cursor) + F.make_dt_interval(hours=F.lit(24 - hour)) - F.expr("INTERVAL '0.000001' SECOND"))
    changes = landed.groupBy(run, planned.alias("missed_day")).agg(F.count("*").alias("delayed_rows"))
    syncs = landed.groupBy(F.to_date(run).alias("day")).agg(F.min(run).alias("first_sync"))
    calendar = syncs.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL").select(
        F.explode(F.sequence("low", "high")).alias("day")
    )
    # One row for each calendar day: the only step that one task does alone.
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = calendar.join(syncs, "day", "left").withColumn("next_sync", F.min("first_sync").over(later))
    missed = days.where(F.col("first_sync").isNull()).select(F.col("day").alias("missed_day"), "next_sync")
    late = changes.withColumnRenamed(run, "next_sync")
    return missed.join(late, ["missed_day", "next_sync"], "left").select(
        "missed_day", "next_sync", F.coalesce("delayed_rows", F.lit(0)).cast("bigint").alias("delayed_rows")
    )
