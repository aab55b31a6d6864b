"""Jobs that persist state: resumable silver upserts, history, the gated refresh.

State lives in a ``TableStore`` under a shared folder. Each job commits a new
version of its table together with its progress (the last applied sync run
and the high-water mark), so a restarted job picks up after the last
completed run: no run is skipped and none is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import as_column, floor_timestamp
from stratum.operators.checks import ERROR, PASS, check_freshness
from stratum.operators.history import is_open, scd2_apply, scd2_replay
from stratum.operators.incremental import STAMP, latest_per_key, newest_first
from stratum.plans import retail
from stratum.plans.suites import gold_suite, silver_suite, wide_suite
from stratum.schemas import CURSOR, CUSTOMERS, EMPLOYEES, ENTITIES, PRODUCTS, RUN, STORES, Entity
from stratum.sources.landing import conform, read_landing
from stratum.sources.store import Commit, TableStore, key_bucket

HISTORY_ENTITIES = (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES)


def concurrently(jobs: dict[str, Callable[[], DataFrame]], workers: int = 8) -> dict[str, DataFrame]:
    """Run independent Spark jobs from driver threads; Spark schedules them together."""
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def _collect_scalar(df: DataFrame) -> object:
    row = df.collect()[0]
    return row[0]


def mark_before(rows: DataFrame, last_run: datetime, commit: Commit | None) -> datetime | None:
    """The high-water mark that applied before ``last_run``; None for the first run."""
    if commit is not None and commit.last_run == last_run:
        return commit.run_mark
    earlier = rows.where(F.col(RUN) < as_column(last_run))
    runs, newest = earlier.agg(
        F.count(F.lit(1)), F.coalesce(F.max(CURSOR), floor_timestamp())
    ).collect()[0]
    if commit is None or commit.last_run is None:
        return newest if runs else None
    return newest if commit.mark is None else max(newest, commit.mark)


def rest_of_run(rows: DataFrame, commit: Commit) -> DataFrame:
    """Rows of the last committed run that its own rules keep.

    A sync may land as many files, and a stream may read them in several
    micro-batches. The later ones are judged by the mark from before the sync,
    as they would have been in one batch with the first.
    """
    rest = rows.where(F.col(RUN) == as_column(commit.last_run))
    if commit.run_mark is None:
        return rest
    return rest.where(F.col(CURSOR) > as_column(commit.run_mark))


class SilverJob:
    """Incremental upsert of one landing table into its keyed silver table.

    The table is stored in buckets of ``bucket_ids`` neighbouring keys. A run writes
    only the buckets in which a record changes.
    """

    def __init__(
        self,
        store: TableStore,
        entity: Entity,
        run_clock: Callable[[Column], Column] | None = None,
        bucket_ids: int | None = None,
    ):
        self.store = store
        self.entity = entity
        self.run_clock = run_clock
        self.bucket = key_bucket(entity.key, bucket_ids or entity.bucket_ids)

    @property
    def table(self) -> str:
        return self.entity.silver

    def current(self) -> tuple[DataFrame | None, Commit | None]:
        commit = self.store.finish(self.table)
        return (None if commit is None else self.store.read(self.table)), commit

    def buckets(self, rows: DataFrame) -> list[int]:
        """The buckets of these rows: a short list, as a bucket is a large part of a table."""
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def pending(self, landed: DataFrame, commit: Commit | None) -> DataFrame:
        """Landed rows of runs after the last committed one."""
        rows = conform(landed, self.entity)
        if commit is not None and commit.last_run is not None:
            rows = rows.where(F.col(RUN) > as_column(commit.last_run))
        return rows

    def with_rest(self, previous: DataFrame, rest: DataFrame) -> DataFrame:
        """``previous`` with more rows of its last run; equal rows keep their stamp."""
        clock = self.run_clock(F.col(RUN)) if self.run_clock is not None else F.col(RUN)
        late = rest.withColumn(STAMP, clock).select(*previous.columns)
        both = previous.withColumn("_late", F.lit(False)).unionByName(
            late.withColumn("_late", F.lit(True))
        )
        ties = [c for c in self.entity.columns if c not in (self.entity.key, CURSOR, RUN)]
        order = newest_first(CURSOR, RUN, [*ties, "_late"])
        return latest_per_key(both, [self.entity.key], order).drop("_late")

    def run(
        self, landed: DataFrame, until: datetime | None = None, only_new: bool = False
    ) -> DataFrame:
        """Apply every pending run (up to ``until`` inclusive) and commit.

        Returns the committed silver table. With nothing pending the table is
        returned unchanged and no version is written. ``only_new`` says that
        ``landed`` is a micro-batch, not the whole landing table: its rows of
        the last committed run are then the rest of that run, and are applied.
        """
        previous, commit = self.current()
        if only_new and commit is not None and commit.last_run is not None:
            rest = rest_of_run(conform(landed, self.entity), commit)
            if buckets := self.buckets(rest):
                stored = self.store.read(self.table, buckets=buckets)
                commit = self.store.replace_buckets(
                    self.table, self.with_rest(stored, rest), commit, self.bucket,
                    last_run=commit.last_run, mark_column=CURSOR, mark=commit.mark,
                    note="rest of run", run_mark=commit.run_mark,
                )
                previous = self.store.read(self.table)
        rows = self.pending(landed, commit)
        if until is not None:
            rows = rows.where(F.col(RUN) <= as_column(until))
        last_run = _collect_scalar(rows.agg(F.max(RUN)))
        if last_run is None:
            if previous is None:
                # Nothing landed yet: an empty table with the silver columns.
                empty = retail.silver_table(rows, self.entity).limit(0)
                self.store.write(self.table, empty, mark_column=CURSOR, note="empty")
                return self.store.read(self.table)
            return previous
        progress = {"last_run": last_run, "run_mark": mark_before(rows, last_run, commit)}
        if commit is None or commit.last_run is None:  # nothing had landed before: the first run
            table = retail.silver_table(rows, self.entity, None, self.run_clock)
            self.store.write(
                self.table, table, mark_column=CURSOR, note="upsert", bucket=self.bucket, **progress
            )
            return self.store.read(self.table)
        mark = as_column(commit.mark)
        buckets = self.buckets(rows.where(F.col(CURSOR) > mark))
        if buckets:
            stored = self.store.read(self.table, buckets=buckets)
            table = retail.silver_table(rows, self.entity, stored, self.run_clock, mark)
            self.store.replace_buckets(
                self.table, table, commit, self.bucket,
                mark_column=CURSOR, mark=commit.mark, note="upsert", **progress,
            )
        else:  # the runs hold late rows only
            folder = commit.version if commit.folder is None else commit.folder
            self.store.commit(replace(commit, version=commit.version + 1, folder=folder, **progress))
        return self.store.read(self.table)

    def refresh(self, landed: DataFrame, stamp: Column | None = None) -> DataFrame:
        """Replace the stored table by one built from every landed row, marks ignored.

        This recovers changes that landed too late for the incremental runs. Later
        runs go on from the new table. Returns the records that were added or moved
        to another cursor: ``record_id, change, old_updated_timestamp,
        new_updated_timestamp``.
        """
        before, _ = self.current()
        rows = conform(landed, self.entity)
        last_run = _collect_scalar(rows.agg(F.max(RUN)))
        if last_run is None:  # nothing landed, so nothing to recover
            same = self.run(landed)
            return self.moved(same, same)
        table = retail.silver_full_refresh(rows, self.entity, as_column(last_run) if stamp is None else stamp)
        self.store.write(
            self.table, table, last_run=last_run, mark_column=CURSOR, note="full refresh",
            run_mark=mark_before(rows, last_run, None), bucket=self.bucket,
        )
        after = self.store.read(self.table)
        return self.moved(after.limit(0) if before is None else before, after)

    def moved(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Records that ``after`` adds to ``before`` or has with another cursor."""
        key = self.entity.key
        old = before.select(F.col(key).alias("old_id"), F.col(CURSOR).alias("old_updated_timestamp"))
        new = after.select(F.col(key).alias("record_id"), F.col(CURSOR).alias("new_updated_timestamp"))
        added = F.col("old_id").isNull()
        same = F.col("old_updated_timestamp").eqNullSafe(F.col("new_updated_timestamp"))
        return new.join(old, new["record_id"] == old["old_id"], "left").where(added | ~same).select(
            "record_id",
            F.when(added, "added").otherwise("advanced").alias("change"),
            "old_updated_timestamp",
            "new_updated_timestamp",
        )


class HistoryJob:
    """Type-2 history of one silver table, advanced with every silver commit.

    Closed versions never change again, so they are stored as one append-only
    delta per commit; only the open versions (one per key) are rewritten. A
    commit therefore writes the keys plus what changed, not the whole history.
    The open table's commit is written last and names the version; the history
    is that open table plus the closed deltas up to the same version.
    """

    def __init__(self, store: TableStore, entity: Entity, run_clock=None):
        self.store = store
        self.entity = entity
        self.run_clock = run_clock

    @property
    def table(self) -> str:
        return f"snapshot_{self.entity.name}"

    @property
    def closed_table(self) -> str:
        return f"{self.table}_closed"

    def open_versions(self) -> tuple[DataFrame | None, Commit | None]:
        commit = self.store.latest_commit(self.table)
        if commit is None:
            return None, None
        return self.store.read(self.table, commit.version), commit

    def history(self) -> DataFrame | None:
        """Every version: the open ones and all closed deltas of committed versions."""
        current, commit = self.open_versions()
        if current is None:
            return None
        deltas = [
            self.store.data_path(self.closed_table, c.version)
            for c in self.store.commits(self.closed_table)
            if c.version <= commit.version
        ]
        if not deltas:
            return current
        closed = self.store.spark.read.schema(current.schema).parquet(*deltas)
        return closed.unionByName(current)

    def _write(self, merged: DataFrame, version: int, **progress) -> None:
        """Commit a merge result, computed once: closed versions first, then the open ones."""
        merged = merged.persist()
        self.store.write(
            self.closed_table, merged.where(~is_open()), last_run=progress["last_run"],
            note="closed", version=version,
        )
        self.store.write(self.table, merged.where(is_open()), note="open", version=version, **progress)
        merged.unpersist()

    def _add_rest(self, landed: DataFrame) -> None:
        """Observe the rows of the last committed run that arrived after it."""
        current, commit = self.open_versions()
        if commit is None or commit.last_run is None:
            return
        rest = rest_of_run(conform(landed, self.entity), commit)
        newest, rows = rest.agg(F.max(CURSOR), F.count(F.lit(1))).collect()[0]
        if not rows:
            return
        ties = [c for c in self.entity.columns if c not in (self.entity.key, CURSOR, RUN)]
        states = latest_per_key(rest, [self.entity.key], newest_first(CURSOR, None, ties))
        clock = self.run_clock(F.col(RUN)) if self.run_clock is not None else F.col(RUN)
        merged = scd2_apply(current, states.withColumn(STAMP, clock).drop(RUN), self.entity.key)
        mark = max((m for m in (commit.mark, newest) if m is not None), default=None)
        self._write(
            merged, commit.version + 1, last_run=commit.last_run, mark=mark, run_mark=commit.run_mark
        )

    def run(self, landed: DataFrame, only_new: bool = False) -> DataFrame:
        """Snapshot every landed run after the last one in the history.

        The history keeps its own progress and high-water mark. So it misses
        nothing when the silver table was committed in an earlier attempt that
        stopped before the history was written. With ``only_new``, ``landed`` is
        a micro-batch whose rows of the last committed run are the rest of it.
        They count as one more snapshot: a key that changed twice within a sync
        read in two batches gets a version for each state.
        """
        if only_new:
            self._add_rest(landed)
        current, commit = self.open_versions()
        rows = conform(landed, self.entity)
        if commit is not None and commit.last_run is not None:
            rows = rows.where(F.col(RUN) > as_column(commit.last_run))
        last_run, newest = rows.agg(F.max(RUN), F.max(CURSOR)).collect()[0]
        if last_run is None and current is not None:
            return self.history()
        before = None if commit is None else commit.mark
        mark = max((m for m in (before, newest) if m is not None), default=None)
        start_mark = None if before is None else as_column(before)
        merged = scd2_replay(
            rows,
            self.entity.key,
            CURSOR,
            RUN,
            history=current,
            start_mark=start_mark,
            run_clock=self.run_clock,
        )
        version = 0 if commit is None else commit.version + 1
        run_mark = None if last_run is None else mark_before(rows, last_run, commit)
        self._write(merged, version, last_run=last_run, mark=mark, run_mark=run_mark)
        return self.history()


REPORT_SCHEMA = (
    "layer string, check_name string, table_name string, severity string, "
    "failures bigint, status string"
)


def gated_refresh(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    build_ts: object | None = None,
    run_clock: Callable[[Column], Column] | None = None,
    landed: dict[str, DataFrame] | None = None,
    warn_after: timedelta | None = None,
    error_after: timedelta | None = None,
    now: object | None = None,
    severities: dict[str, str] | None = None,
) -> DataFrame:
    """Refresh silver, wide and gold in order, stopping at an error-level check.

    Each layer is written before it is checked; when a check of severity
    ``error`` fails, later layers are left unwritten and nothing already
    written is rolled back. Rerunning with the same ``root`` resumes from the
    persisted silver state. Returns the report of every check that ran.

    With ``warn_after`` or ``error_after`` the newest change of each landing table
    is graded first, at ``now`` (by default the latest sync), and nothing is
    written when one is older than ``error_after``. ``severities`` maps check names
    to the severity they have in this refresh. ``landed`` gives landing tables by
    entity name that take the place of those in the folder.
    """
    store = TableStore(spark, root)
    report: list[Row] = []

    def checked(layer: str, suite: DataFrame) -> bool:
        rows = suite.collect()
        report.extend(Row(layer=layer, **r.asDict()) for r in rows)
        return not any(r["status"] == ERROR for r in rows)

    def result() -> DataFrame:
        return spark.createDataFrame(
            [tuple(r[c] for c in ("layer", "check_name", "table_name", "severity",
                                  "failures", "status")) for r in report],
            REPORT_SCHEMA,
        )

    landed = {name: read_landing(spark, landing_dir, e) for name, e in ENTITIES.items()} | (landed or {})
    sources = {ENTITIES[name].landing: df for name, df in landed.items()}
    if now is None:
        now = retail.Landing(spark, landing_dir).latest_sync()
    freshness = check_freshness(sources, CURSOR, now, warn_after, error_after)
    if freshness is not None and not checked(
        "source",
        freshness.select(
            F.concat(F.lit("freshness_"), "table_name").alias("check_name"),
            "table_name",
            F.lit(ERROR).alias("severity"),
            (F.col("status") != PASS).cast("bigint").alias("failures"),
            "status",
        ),
    ):
        return result()
    # The six silver jobs are independent: submit them together so the
    # cluster runs their stages side by side.
    silver = concurrently(
        {e.name: (lambda e=e: SilverJob(store, e, run_clock).run(landed[e.name]))
         for e in ENTITIES.values()}
    )
    if not checked(
        "silver",
        silver_suite(
            {"silver_products": silver["products"], "silver_orders": silver["orders"]}, severities
        ),
    ):
        return result()

    if build_ts is None:
        clock = retail.Landing(spark, landing_dir).latest_sync()
        build = as_column(_collect_scalar(spark.range(1).select(clock)))
    else:
        build = as_column(build_ts)
    wide = retail.wide_orders(
        silver["orders"],
        silver["customers"],
        silver["order_items"],
        silver["products"],
        silver["employees"],
        silver["stores"],
        build,
    )
    store.write("wide_orders", wide, note="rebuild")
    wide = store.read("wide_orders")
    if not checked("wide", wide_suite({"wide_orders": wide}, severities)):
        return result()

    gold = retail.gold_tables(silver, wide, build)

    def rebuild(name: str, df: DataFrame) -> DataFrame:
        commit = store.write(name, df, note="rebuild")
        return store.read(name, commit.version)

    jobs = {name: (lambda n=name, d=df: rebuild(n, d)) for name, df in gold.items()}
    jobs.update(
        {f"snapshot_{e.name}": (lambda e=e: HistoryJob(store, e, run_clock).run(landed[e.name]))
                 for e in HISTORY_ENTITIES}
    )
    done = concurrently(jobs)
    written = {name: done[name] for name in gold}
    checked("gold", gold_suite(written, severities))
    return result()
