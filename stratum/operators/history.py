"""Type-2 history (SCD2) with a timestamp strategy.

A version opens when a key is first seen and is closed when a later observed
state of the key carries a cursor greater than the open version's
``valid_from``; the closing ``valid_to`` is that new cursor and a new version
opens at it. Attributes are never compared, a NULL on either side is never
"greater", keys that disappear stay open, and an open version ends at
9999-12-31 rather than NULL.

``scd2_merge`` is the one implementation: it takes the existing history and a
frame of observed states, possibly several per key in observation order, and
needs one shuffle on the key for the open versions plus the new states; closed
versions pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.columns import as_column, sentinel_timestamp, version_id
from stratum.operators.incremental import CURSOR, RUN, latest_per_key, newest_first, replay_kept
from stratum.operators.incremental import default_tie_breakers

SCD_ID = "scd_id"
SCD_UPDATED_AT = "scd_updated_at"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
SCD_COLUMNS = [SCD_ID, SCD_UPDATED_AT, VALID_FROM, VALID_TO]

_SEQ = "__seq"
_OPEN = "__open"


def scd2_versions(states: DataFrame, key: str, cursor: str = CURSOR) -> DataFrame:
    """States as open versions: adds scd_id, scd_updated_at, valid_from, valid_to."""
    return states.select(
        *states.columns,
        version_id(key, cursor).alias(SCD_ID),
        F.col(cursor).alias(SCD_UPDATED_AT),
        F.col(cursor).alias(VALID_FROM),
        sentinel_timestamp().alias(VALID_TO),
    )


def is_open(valid_to: str = VALID_TO) -> Column:
    return F.col(valid_to) == sentinel_timestamp()


def scd2_merge(
    history: DataFrame | None,
    states: DataFrame,
    key: str,
    cursor: str = CURSOR,
    sequence: str | None = None,
) -> DataFrame:
    """History after observing ``states`` in ``sequence`` order.

    ``states`` has the tracked table's columns; with ``sequence`` it may hold
    several observations of a key (one per value of ``sequence``), otherwise
    one. The result has the state columns followed by ``SCD_COLUMNS``.
    """
    cols = [c for c in states.columns if c != sequence]
    seq = F.col(sequence) if sequence else F.lit(0)
    new = scd2_versions(states.select(*cols, seq.alias(_SEQ)), key, cursor)
    new = new.withColumn(_OPEN, F.lit(False))
    out_cols = cols + SCD_COLUMNS
    if history is not None:
        closed = history.where(~is_open()).select(*out_cols)
        current = history.where(is_open()).select(
            *out_cols, F.lit(None).cast(new.schema[_SEQ].dataType).alias(_SEQ),
            F.lit(True).alias(_OPEN),
        )
        candidates = current.unionByName(new.select(*out_cols, _SEQ, _OPEN))
    else:
        closed = None
        candidates = new.select(*out_cols, _SEQ, _OPEN)

    # Open versions sort before any new observation of their key. Without a
    # history the order is the observation order alone, which the states
    # usually arrive sorted by.
    if history is None:
        w = Window.partitionBy(key).orderBy(F.col(_SEQ).asc_nulls_first())
    else:
        w = Window.partitionBy(key).orderBy(F.col(_OPEN).desc(), F.col(_SEQ).asc_nulls_first())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    rank = F.row_number().over(w)
    anchor_ok = F.first(VALID_FROM).over(whole).isNotNull()
    newer = F.coalesce(F.col(VALID_FROM) > F.max(VALID_FROM).over(earlier), F.lit(False))
    accepted = F.col(_OPEN) | (rank == 1) | (anchor_ok & newer)
    kept = (
        candidates.withColumn("__accepted", accepted)
        .where(F.col("__accepted"))
        .drop("__accepted")
    )
    # Each kept version ends where the next kept one starts, else stays open.
    nxt = F.lead(VALID_FROM).over(w)
    merged = kept.select(
        *cols,
        SCD_ID,
        SCD_UPDATED_AT,
        VALID_FROM,
        F.when(nxt.isNotNull(), nxt).otherwise(F.col(VALID_TO)).alias(VALID_TO),
    )
    if closed is not None:
        merged = closed.unionByName(merged)
    return merged


def scd2_initial(current: DataFrame, key: str, cursor: str = CURSOR) -> DataFrame:
    """First snapshot: one open version per key."""
    return scd2_merge(None, current, key, cursor)


def scd2_apply(history: DataFrame, current: DataFrame, key: str, cursor: str = CURSOR) -> DataFrame:
    """One snapshot run: compare the current table with the open versions."""
    return scd2_merge(history, current, key, cursor)


def run_states(
    landed: DataFrame,
    key: str,
    cursor: str = CURSOR,
    run: str = RUN,
    start_mark: Column | None = None,
    first_run_open: bool = True,
) -> DataFrame:
    """The row each sync run wrote per key: the keyed table's state after each run.

    Rows keep the ``run`` column; a run that did not touch a key has no row.
    The newest row per (key, run) is taken with a rank filter, which Spark
    applies partially before the shuffle: a key with a huge share of the rows
    leaves each map task with at most one row per run, so what reaches the
    per-key history window is bounded by the number of runs.
    """
    kept = replay_kept(landed, cursor, run, start_mark, first_run_open)
    ties = default_tie_breakers(landed, [key, cursor, run])
    return latest_per_key(kept.select(*landed.columns), [key, run], newest_first(cursor, None, ties))


def scd2_replay(
    landed: DataFrame,
    key: str,
    cursor: str = CURSOR,
    run: str = RUN,
    history: DataFrame | None = None,
    start_mark: Column | None = None,
    run_clock=None,
    stamp_col: str = "processed_at",
) -> DataFrame:
    """History after snapshotting the keyed table after every sync run.

    Equivalent to running the incremental upsert and ``scd2_apply`` once per
    run in ascending order, but planned as one job.
    """
    states = run_states(
        landed, key, cursor, run, start_mark,
        first_run_open=history is None and start_mark is None,
    )
    clock = run_clock(F.col(run)) if run_clock is not None else F.col(run)
    states = states.withColumn(stamp_col, clock)
    cols = [c for c in states.columns if c != run] + [run]
    states = states.select(*cols)
    merged = scd2_merge(history, states, key, cursor, sequence=run)
    return merged


def active_versions(history: DataFrame, flag: str = "is_active", value: str = "Y") -> DataFrame:
    """Versions whose business flag equals ``value`` exactly, open or closed."""
    return history.where(F.col(flag) == F.lit(value))


def changed_keys(history: DataFrame, key: str, name: str = "versions") -> DataFrame:
    """Keys with more than one version, with their version counts."""
    return (
        history.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def as_of(history: DataFrame, moment: object) -> DataFrame:
    """Versions valid at ``moment``: valid_from <= moment < valid_to."""
    ts = as_column(moment)
    return history.where((F.col(VALID_FROM) <= ts) & (ts < F.col(VALID_TO)))


def interval_problems(history: DataFrame, key: str) -> DataFrame:
    """Keys whose versions break the history's invariants.

    One row per key and problem: ``open_count`` when the key has no open version
    or several, ``overlap`` when a version ends after the next one starts and
    ``gap`` when it ends before. Each key's versions form one window partition,
    bounded by the number of snapshot runs.
    """
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM).asc_nulls_first())
    nxt = F.lead(VALID_FROM).over(w)
    per_version = history.select(
        key,
        is_open().alias("__open"),
        (F.col(VALID_TO) > nxt).alias("__overlap"),
        (F.col(VALID_TO) < nxt).alias("__gap"),
    )
    per_key = per_version.groupBy(key).agg(
        F.count_if(F.col("__open")).alias("__opens"),
        F.max(F.coalesce(F.col("__overlap"), F.lit(False))).alias("__any_overlap"),
        F.max(F.coalesce(F.col("__gap"), F.lit(False))).alias("__any_gap"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("__opens") != 1, F.lit("open_count")),
            F.when(F.col("__any_overlap"), F.lit("overlap")),
            F.when(F.col("__any_gap"), F.lit("gap")),
        )
    )
    return per_key.select(F.col(key).alias("record_id"), F.explode(problems).alias("problem"))


def change_log_history(
    landed: DataFrame,
    key: str,
    cursor: str = CURSOR,
    run: str = RUN,
    columns: list[str] | None = None,
) -> DataFrame:
    """Every landed state of each key, with validity from cursor to next cursor.

    One row per key and distinct non-NULL cursor, taken from the latest landed
    copy; late rows take their place by cursor. This records states between
    sync runs that a snapshot taken after each run never sees.

    A key's states are ordered within (key, day of cursor) buckets, so even a
    key with a large share of all rows is spread over many tasks; the last
    state of a bucket ends where the key's next non-empty bucket starts, found
    over one row per (key, bucket).
    """
    columns = columns or [c for c in landed.columns if c != run]
    ties = default_tie_breakers(landed, [key, cursor, run])
    order = [F.col(run).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in ties]
    states = latest_per_key(landed.where(F.col(cursor).isNotNull()), [key, cursor], order)
    bucket = "__bucket"
    states = states.select(*columns, F.date_trunc("day", F.col(cursor)).alias(bucket))
    in_bucket = Window.partitionBy(key, bucket).orderBy(F.col(cursor).asc())
    rows = states.select(*columns, bucket, F.lead(cursor).over(in_bucket).alias("__next"))
    starts = rows.groupBy(key, bucket).agg(F.min(cursor).alias("__start"))
    following = starts.select(
        F.col(key).alias("__key"),
        F.col(bucket).alias("__b"),
        F.lead("__start").over(Window.partitionBy(key).orderBy(bucket)).alias("__next_start"),
    )
    joined = rows.join(
        following,
        (rows[key] == following["__key"]) & (rows[bucket] == following["__b"]),
        "left",
    )
    valid_to = F.coalesce(F.col("__next"), F.col("__next_start"), sentinel_timestamp())
    return joined.select(*columns, F.col(cursor).alias(VALID_FROM), valid_to.alias(VALID_TO))
