"""Per-sync quality of landing streams: rows, missing cursors, late rows, replays.

State carried between micro-batches, in a ``TableStore``:

* ``<table>_quality``  - the metrics and the greatest cursor of every sync measured so far,
* ``<table>_seen``     - a 256-bit digest of every distinct row seen so far, with its copies in each sync.

A sync's numbers depend only on earlier syncs, never on how rows are grouped
into micro-batches: the rows of a sync that is split over several batches are
added to its metrics as they arrive. A batch that is retried after its commit
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions.columns import as_column
from stratum.operators.incremental import FIRST, MARK, sync_runs
from stratum.operators.sizing import bounded_broadcast
from stratum.schemas import CURSOR, RUN, Entity
from stratum.sources.store import RECORD_TIMESTAMP_FORMAT, TableStore

DIGEST = "__digest"
COPIES = "__copies"
GREATEST = "greatest_cursor"
COUNTS = ["rows", "null_cursor", "behind_mark", "replays"]


def row_digest(columns: list[str]):
    """SHA-256 of a row's values: NULL differs from an empty string, and
    timestamps count to the microsecond (JSON's default stops at milliseconds)."""
    values = F.struct(*[F.col(c) for c in columns])
    return F.sha2(F.to_json(values, {"timestampFormat": RECORD_TIMESTAMP_FORMAT}), 256)


def row_copies(batch: DataFrame, run: str = RUN) -> DataFrame:
    """The digest of each distinct row of a sync, and how often the sync has it."""
    digest = row_digest([c for c in batch.columns if c != run])
    return batch.groupBy(digest.alias(DIGEST), run).agg(F.count(F.lit(1)).alias(COPIES))


def sync_quality(
    batch: DataFrame,
    copies: DataFrame,
    seen: DataFrame | None,
    earlier: DataFrame | None,
    cursor: str = CURSOR,
    run: str = RUN,
) -> DataFrame:
    """Metrics of the syncs in ``batch``, given its ``row_copies``, those of earlier rows and the metrics of earlier syncs."""
    cursors = batch.groupBy(run).agg(F.max(cursor).alias(cursor))
    if earlier is not None:
        cursors = cursors.unionByName(earlier.select(run, F.col(GREATEST).alias(cursor)))
    runs = sync_runs(cursors, cursor, run).select(run, MARK, FIRST)
    marked = batch.join(bounded_broadcast(runs), run)
    behind = (~F.col(FIRST)) & F.coalesce(F.col(cursor) <= F.col(MARK), F.lit(False))
    if seen is not None:
        # Only digests that occur in this batch matter: a semi join first keeps
        # the large digest state from being shuffled against itself.
        batch_digests = copies.select(F.col(DIGEST).alias("__batch_digest")).distinct()
        known = (
            seen.join(batch_digests, seen[DIGEST] == batch_digests["__batch_digest"], "left_semi")
            .select(F.col(DIGEST).alias("__known"))
            .distinct()
        )
        copies = copies.join(known, copies[DIGEST] == known["__known"], "left")
        repeated = F.col("__known").isNotNull()
    else:
        repeated = F.lit(False)
    first_sync = F.min(run).over(Window.partitionBy(DIGEST))
    replays = copies.select(
        run,
        (
            F.col(COPIES)
            - F.when(~repeated & (F.col(run) == first_sync), 1).otherwise(0)
        ).alias("__replays"),
    ).groupBy(run).agg(F.sum("__replays").alias("replays"))
    counts = marked.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(cursor).isNull()).alias("null_cursor"),
        F.count_if(behind).alias("behind_mark"),
        F.max(cursor).alias(GREATEST),
    )
    return counts.join(replays, run, "left").select(
        run,
        F.col("rows").cast("bigint"),
        F.col("null_cursor").cast("bigint"),
        F.col("behind_mark").cast("bigint"),
        F.coalesce("replays", F.lit(0)).cast("bigint").alias("replays"),
        GREATEST,
    )


class LandingQuality:
    """Streams one landing table and appends the metrics of each arriving sync."""

    def __init__(self, store: TableStore, entity: Entity):
        self.store = store
        self.entity = entity

    @property
    def metrics_table(self) -> str:
        return f"{self.entity.name}_quality"

    @property
    def seen_table(self) -> str:
        return f"{self.entity.name}_seen"

    def process(self, batch: DataFrame, batch_id: int, stream: str = "") -> None:
        """Add one micro-batch; ``stream`` tells streams with their own batch numbers apart.

        Another stream starts over with rows that are known, so of its rows only those
        of later syncs count.
        """
        last = self.store.latest_commit(self.metrics_table)
        note = f"batch {batch_id} of {stream}"
        if last is not None and last.note == note:
            return
        if last is not None:
            known = as_column(last.last_run)
            same = last.note.partition(" of ")[2] == stream
            batch = batch.where(F.col(RUN) >= known if same else F.col(RUN) > known)
        newest_run = batch.agg(F.max(RUN)).collect()[0][0]
        if newest_run is None:
            return
        # Both tables get one version for each batch. Digests of a later version than
        # the metrics belong to a batch that failed in between; they are written anew.
        version = 0 if last is None else last.version + 1
        seen, previous = None, None
        if last is not None:
            paths = [self.store.data_path(self.seen_table, v) for v in range(version)]
            seen = self.store.spark.read.parquet(*paths)
            previous = self.store.read(self.metrics_table, last.version)
        # Rows are digested once: the metrics are taken from the written digests.
        self.store.write(self.seen_table, row_copies(batch), last_run=newest_run, note=note, version=version)
        metrics = sync_quality(batch, self.store.read(self.seen_table, version), seen, previous)
        if previous is not None:
            added = [F.sum(c).alias(c) for c in COUNTS]
            metrics = previous.unionByName(metrics).groupBy(RUN).agg(*added, F.max(GREATEST).alias(GREATEST))
        self.store.write(self.metrics_table, metrics, last_run=newest_run, note=note, version=version)

    def start(self, stream: DataFrame, checkpoint_location: str) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(lambda batch, number: self.process(batch, number, checkpoint_location))
            .option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )

    def metrics(self) -> DataFrame:
        return self.store.read(self.metrics_table).drop(GREATEST)
