"""A versioned table store on any Hadoop-compatible file system.

Parquet has no MERGE and a table cannot be overwritten while it is being
read, so every write of a table goes to a new version folder, and a small
commit record written *after* the data makes the version visible:

    <root>/<table>/v=<n>/            data of version n
    <root>/<table>/_commits/v=<n>/   one JSON record: progress of version n

A job that dies mid-write leaves an uncommitted folder; the next attempt
writes the same version number again with overwrite, so nothing half-written
is ever read and no run is applied twice.

A large keyed table can be laid out in buckets, ranges of its key. A small
change then rewrites only the buckets it touches (``replace_buckets``): they are
written beside the table first and overwrite the table's partitions once they are
complete. If the job dies in between, ``finish`` repeats the second step.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import floor_timestamp

# Commit records keep full microsecond precision: a mark read back even a
# microsecond early would let an applied row pass the filter again.
RECORD_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Partition column of bucketed tables; readers of a table never see it.
BUCKET = "key_bucket"

# Buckets are written again whenever one of their records changes, twice each time.
BUCKET_COMPRESSION = "zstd"

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("last_run", T.TimestampType()),
        T.StructField("mark", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
        T.StructField("run_mark", T.TimestampType()),
        T.StructField("folder", T.LongType()),
    ]
)


def key_bucket(key: str, ids: int) -> Column:
    """The bucket of a whole-number key: ``ids`` neighbouring keys share one.

    Keys are given out in order, so recent records lie in few buckets. NULL keys
    have bucket -1.
    """
    return F.coalesce(F.floor(F.col(key) / F.lit(ids)), F.lit(-1)).cast("long")


@dataclass(frozen=True)
class Commit:
    table: str
    version: int
    last_run: datetime | None
    mark: datetime | None
    rows: int | None
    committed_at: datetime | None
    note: str | None = None
    # The high-water mark before ``last_run``; None when that was the first run.
    run_mark: datetime | None = None
    # The version whose folder holds the data, if not this one.
    folder: int | None = None


class TableStore:
    """Versioned Parquet tables with commit records under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._marked = False
        self._marking = threading.Lock()

    def _ensure_marker(self) -> None:
        """A commit record of the store itself, so listing commits never reads
        a missing path (a failed read would only mean "no commits yet").
        Jobs that start together wait for the first one to write it."""
        with self._marking:
            if not self._marked:
                self._write_marker()
                self._marked = True

    def _write_marker(self) -> None:
        record = self.spark.createDataFrame(
            [("_store", -1, None, None, 0, datetime.now().astimezone(), "store", None, None)], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("overwrite").option(
            "timestampFormat", RECORD_TIMESTAMP_FORMAT
        ).json(f"{self.root}/_store/_commits/v=0")

    def data_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def commit_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/_commits/v={version}"

    def commits(self, table: str) -> list[Commit]:
        """Committed versions of ``table``, oldest first (small metadata)."""
        self._ensure_marker()
        rows = (
            self.spark.read.schema(COMMIT_SCHEMA)
            .option("recursiveFileLookup", True)
            .option("timestampFormat", RECORD_TIMESTAMP_FORMAT)
            .json(f"{self.root}/{{_store,{table}}}/_commits")
            .where(F.col("table") == F.lit(table))
            .collect()
        )
        names = [f.name for f in COMMIT_SCHEMA.fields]
        commits = [
            Commit(**{n: r[n] for n in names}) for r in rows if r["version"] is not None
        ]
        return sorted(commits, key=lambda c: c.version)

    def latest_commit(self, table: str) -> Commit | None:
        commits = self.commits(table)
        return commits[-1] if commits else None

    def read(
        self, table: str, version: int | None = None, buckets: list[int] | None = None
    ) -> DataFrame | None:
        """The table, or only some of its buckets; None if it was never written.

        Buckets are replaced in place, so an older version of a bucketed table can
        be read only until then.
        """
        if version is None:
            commit = self.latest_commit(table)
            if commit is None:
                return None
            version = commit.version if commit.folder is None else commit.folder
        df = self.spark.read.parquet(self.data_path(table, version))
        if buckets is not None:  # a table without rows has no buckets yet
            df = df.where(F.col(BUCKET).isin(buckets) if BUCKET in df.columns else F.lit(False))
        return df.drop(BUCKET)

    def write(
        self,
        table: str,
        df: DataFrame,
        last_run: datetime | None = None,
        mark_column: str | None = None,
        mark: datetime | None = None,
        note: str | None = None,
        version: int | None = None,
        run_mark: datetime | None = None,
        bucket: Column | None = None,
        folder: int | None = None,
    ) -> Commit:
        """Write ``df`` as the next version of ``table`` and commit it.

        With ``mark_column`` the commit records the column's greatest value in
        the written data (1900-01-01 when it has none), or ``mark`` if that is
        greater: the table's high-water mark. Otherwise ``mark`` is recorded as
        given. ``bucket`` lays the table out in buckets, and ``folder`` names the
        version whose folder is written instead of a new one.
        """
        if version is None:
            latest = self.latest_commit(table)
            version = 0 if latest is None else latest.version + 1
        path = self.data_path(table, version if folder is None else folder)
        # Row count and mark are observed while writing: no second pass.
        metrics = [F.count(F.lit(1)).alias("rows")]
        if mark_column is not None:
            metrics.append(F.coalesce(F.max(mark_column), floor_timestamp()).alias("mark"))
        observed = Observation(f"write_{table}_{version}_{uuid.uuid4().hex}")
        rows = df.observe(observed, *metrics)
        if bucket is None:
            writer = rows.write
        else:
            # One task for each small bucket, several for a large one.
            writer = rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET)
            writer = writer.option("compression", BUCKET_COMPRESSION)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        stats = observed.get
        if bucket is not None and not stats["rows"]:
            df.limit(0).write.mode("append").parquet(path)  # one file, to keep the columns
        if mark_column is not None:
            mark = stats["mark"] if mark is None else max(mark, stats["mark"])
        return self.commit(
            Commit(table, version, last_run, mark, stats["rows"], datetime.now().astimezone(), note, run_mark, folder)
        )

    def commit(self, commit: Commit) -> Commit:
        """Record a version; its data must be complete."""
        record = self.spark.createDataFrame([tuple(commit.__dict__.values())], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").option(
            "timestampFormat", RECORD_TIMESTAMP_FORMAT
        ).json(self.commit_path(commit.table, commit.version))
        return commit

    def replace_buckets(self, table: str, df: DataFrame, latest: Commit, bucket: Column, **progress) -> Commit:
        """Commit ``df``, all rows of some buckets, in place of those buckets' rows.

        ``latest`` is the table's last commit. Other buckets aren't written.
        """
        # The folder of changes is used again each time, so it never holds more than one batch.
        changes = self.write(
            f"{table}_changes", df, version=latest.version + 1, bucket=bucket, folder=0, **progress
        )
        return self._apply(table, latest, changes)

    def finish(self, table: str) -> Commit | None:
        """The table's last commit, after completing a replacement that was cut short."""
        latest, changes = self.latest_commit(table), self.latest_commit(f"{table}_changes")
        if latest is None or changes is None or changes.version <= latest.version:
            return latest
        return self._apply(table, latest, changes)

    def _apply(self, table: str, latest: Commit, changes: Commit) -> Commit:
        folder = latest.version if latest.folder is None else latest.folder
        self.spark.read.parquet(self.data_path(changes.table, 0)).write.partitionBy(BUCKET).mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").option("compression", BUCKET_COMPRESSION).parquet(self.data_path(table, folder))
        return self.commit(replace(changes, table=table, folder=folder))
