"""Incremental loading: high-water marks, cursor filters and keyed upserts.

The rules follow a timestamp-cursor incremental model:

* The first load takes every row, NULL cursors included.
* Every later run keeps only rows whose cursor is strictly greater than the
  target's high-water mark (the greatest cursor it holds, 1900-01-01 when it
  holds none). Late rows, rows at the mark and NULL cursors are skipped.
* Within a run the newest row per key wins whole and replaces the key's row or
  is inserted. Nothing is ever deleted.

``replay_upsert`` applies a whole sequence of sync runs in one plan instead of
one job per run: the mark before run *i* is the running maximum of the cursors
of all earlier runs, computed over one row per run (see ``sync_runs``), and
the final row per key is the newest kept row. That turns hundreds of daily jobs into two
scans of the landing table and one shuffle on the record key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import floor_timestamp
from stratum.operators.sizing import bounded_broadcast
from stratum.schemas import CURSOR, RUN

MARK = "_mark_before"
MARK_AFTER = "_mark_after"
FIRST = "_first_run"
RUN_MAX = "_run_max"
STAMP = "processed_at"


def high_water_mark(df: DataFrame, cursor: str = CURSOR) -> Column:
    """Greatest cursor in ``df`` or 1900-01-01, as an uncorrelated scalar subquery."""
    return df.select(F.coalesce(F.max(cursor), floor_timestamp())).scalar()


def incremental_filter(
    source: DataFrame, target: DataFrame | None, cursor: str = CURSOR
) -> DataFrame:
    """Rows of ``source`` newer than ``target``'s mark; everything on a first load."""
    if target is None:
        return source
    return source.where(F.col(cursor) > high_water_mark(target, cursor))


def newest_first(
    cursor: str = CURSOR, run: str | None = None, tie_breakers: Sequence[str] = ()
) -> list[Column]:
    """Ordering that puts the newest row first: cursor (NULL lowest), then run.

    The tie-breakers make equal-cursor ties resolve the same way on every run
    and engine; any of the tied rows would be a valid winner.
    """
    order = [F.col(cursor).desc_nulls_last()]
    if run is not None:
        order.append(F.col(run).desc_nulls_last())
    order += [F.col(c).asc_nulls_first() for c in tie_breakers]
    return order


def default_tie_breakers(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(exclude) and not c.startswith("_")]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``row_number() = 1``).

    Filtering directly on the rank lets Spark insert a partial per-key limit
    before the shuffle, so a key with many rows ships one row per map task.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    stamp: Column | None = None,
    stamp_col: str = STAMP,
) -> DataFrame:
    """Replace ``target`` rows whose key is in ``batch`` and insert the rest.

    ``batch`` must already hold one row per key. Keys match null-safely, so a
    bad NULL key replaces itself instead of piling up run after run.
    """
    rows = batch if stamp is None else batch.withColumn(stamp_col, stamp)
    if target is None:
        return rows
    rows = rows.select(*target.columns)
    incoming = rows.select(F.col(key).alias("__incoming_key"))
    untouched = target.join(
        incoming, target[key].eqNullSafe(incoming["__incoming_key"]), "left_anti"
    )
    return untouched.unionByName(rows)


def apply_batch(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    stamp: Column,
    cursor: str = CURSOR,
    run: str | None = RUN,
    stamp_col: str = STAMP,
) -> DataFrame:
    """One incremental run: mark filter, newest row per key, upsert."""
    filtered = incremental_filter(batch, target, cursor)
    exclude = [key, cursor] + ([run] if run else [])
    winners = latest_per_key(
        filtered,
        [key],
        newest_first(cursor, run if run in batch.columns else None,
                     default_tie_breakers(batch, exclude)),
    )
    return upsert(target, winners, key, stamp, stamp_col)


def sync_runs(
    landed: DataFrame,
    cursor: str = CURSOR,
    run: str = RUN,
    start_mark: Column | None = None,
    first_run_open: bool = True,
) -> DataFrame:
    """One row per sync run with the mark before and after it.

    The mark before a run is the greatest cursor of all earlier runs. It is
    computed in two levels so no step orders all runs in one task: a running
    maximum within each day of runs (one window partition per day), and a
    running maximum over one row per day for everything before that day.
    """
    per_run = (
        landed.where(F.col(run).isNotNull())
        .groupBy(run)
        .agg(F.max(cursor).alias(RUN_MAX))
        .withColumn("__day", F.date_trunc("day", F.col(run)))
    )
    in_day = Window.partitionBy("__day").orderBy(run)
    day_before = F.max(RUN_MAX).over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    day_through = F.max(RUN_MAX).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    first_in_day = F.row_number().over(in_day) == 1
    runs = per_run.select(
        run, RUN_MAX, "__day",
        day_before.alias("__day_before"),
        day_through.alias("__day_through"),
        first_in_day.alias("__first_in_day"),
    )
    # One row per day: the days' maxima, then their running maximum.
    days = per_run.groupBy("__day").agg(F.max(RUN_MAX).alias("__day_max"))
    over_days = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("__day").alias("__d"),
        F.max("__day_max").over(over_days).alias("__earlier_days"),
        (F.row_number().over(Window.orderBy("__day")) == 1).alias("__first_day"),
    )
    runs = runs.join(days, runs["__day"] == days["__d"])
    before = F.greatest(F.col("__earlier_days"), F.col("__day_before"))
    after = F.greatest(F.col("__earlier_days"), F.col("__day_through"))
    if start_mark is not None:
        before = F.greatest(before, start_mark)
        after = F.greatest(after, start_mark)
    first = (F.col("__first_day") & F.col("__first_in_day")) if first_run_open else F.lit(False)
    return runs.select(
        run,
        F.coalesce(before, floor_timestamp()).alias(MARK),
        F.coalesce(after, floor_timestamp()).alias(MARK_AFTER),
        first.alias(FIRST),
        RUN_MAX,
    )


def checked_runs(
    landed: DataFrame, cursor: str = CURSOR, run: str = RUN, first_run_open: bool = True
) -> DataFrame:
    """The run table of ``landed`` (run, mark before, mark after, first-run flag),
    computed once, size-checked and marked for broadcast."""
    return bounded_broadcast(
        sync_runs(landed, cursor, run, None, first_run_open).select(run, MARK, MARK_AFTER, FIRST)
    )


def with_run_marks(
    landed: DataFrame,
    cursor: str = CURSOR,
    run: str = RUN,
    start_mark: Column | None = None,
    first_run_open: bool = True,
) -> DataFrame:
    """Landed rows with their run's mark and first-run flag attached.

    The run table is broadcast after its size is checked; shuffling the landed
    rows on the run column instead would send the whole first sync, usually the
    largest, to one task.
    """
    if start_mark is None:
        runs = checked_runs(landed, cursor, run, first_run_open).select(run, MARK, FIRST)
    else:
        runs = bounded_broadcast(
            sync_runs(landed, cursor, run, start_mark, first_run_open).select(run, MARK, FIRST)
        )
    return landed.join(runs, run).select(*landed.columns, MARK, FIRST)


def kept_condition(cursor: str = CURSOR) -> Column:
    """True for rows a run applies: all first-run rows, then cursor > mark."""
    return F.col(FIRST) | F.coalesce(F.col(cursor) > F.col(MARK), F.lit(False))


def replay_kept(
    landed: DataFrame,
    cursor: str = CURSOR,
    run: str = RUN,
    start_mark: Column | None = None,
    first_run_open: bool = True,
) -> DataFrame:
    """Rows that the run-by-run incremental job would apply, all runs at once."""
    marked = with_run_marks(landed, cursor, run, start_mark, first_run_open)
    return marked.where(kept_condition(cursor))


def replay_upsert(
    landed: DataFrame,
    key: str,
    cursor: str = CURSOR,
    run: str = RUN,
    previous: DataFrame | None = None,
    run_clock: Callable[[Column], Column] | None = None,
    stamp_col: str = STAMP,
    start_mark: Column | None = None,
) -> DataFrame:
    """The keyed table after applying every run of ``landed`` in run order.

    Equivalent to calling ``apply_batch`` once per distinct ``run`` value in
    ascending order, starting from ``previous`` (``None`` for a first load).
    ``run_clock`` maps the run column to the stamp written by that run; by
    default a run is stamped with its own sync time, which makes a replay
    reproducible. ``start_mark`` is the whole table's mark where ``previous`` is
    only the part of it that the runs change.
    """
    if start_mark is None and previous is not None:
        start_mark = high_water_mark(previous, cursor)
    kept = replay_kept(landed, cursor, run, start_mark, first_run_open=previous is None)
    kept = kept.drop(MARK, FIRST)
    ties = default_tie_breakers(landed, [key, cursor, run])
    # Later runs only keep cursors above every earlier cursor, so the newest
    # kept row per key is the one written by the last run that touched it.
    winners = latest_per_key(kept, [key], newest_first(cursor, run, ties))
    clock = run_clock(F.col(run)) if run_clock is not None else F.col(run)
    return upsert(previous, winners, key, clock, stamp_col)
