"""Keeping silver tables and their history current from a landing stream.

The landing folder receives the files of each sync, one or many; it is read with
Structured Streaming's file source and every micro-batch is handed to the
same jobs the batch pipeline uses (``foreachBatch``). A micro-batch may hold
several syncs: the upsert applies them in sync order with the per-sync mark
rules, never as one merged batch.

Exactly once: the query's checkpoint records which files each batch read, and
the silver table commits record the last applied sync and the mark before it. A
sync whose files fall into several batches is completed batch by batch; files of
an older sync must not follow those of a newer one. A batch replayed after a
failure finds its rows already applied and changes nothing; a batch that died
before its commit rewrites the same uncommitted version.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratum.functions.columns import as_column
from stratum.plans.jobs import HistoryJob, SilverJob
from stratum.schemas import Entity
from stratum.sources.store import TableStore


def landing_stream(
    spark: SparkSession, path: str, entity: Entity, files_per_batch: int | None = None
) -> DataFrame:
    """The landing folder as a stream, typed by the entity's declared schema."""
    reader = spark.readStream.schema(entity.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def batch_clock() -> callable:
    """Stamp rows with the wall-clock time at which their micro-batch is written."""
    now = datetime.now(timezone.utc)
    return lambda _run: as_column(now)


class StreamingSilver:
    """Upsert each micro-batch of a landing stream into a persisted silver table."""

    def __init__(self, store: TableStore, entity: Entity, with_history: bool = False):
        self.store = store
        self.entity = entity
        self.with_history = with_history

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clock = batch_clock()
        silver = SilverJob(self.store, self.entity, clock)
        silver.run(batch, only_new=True)
        if self.with_history:
            HistoryJob(self.store, self.entity, clock).run(batch, only_new=True)

    def start(
        self, stream: DataFrame, checkpoint_location: str, available_now: bool = True
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint_location
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    def table(self) -> DataFrame:
        return self.store.read(self.entity.silver)

    def history(self) -> DataFrame:
        return HistoryJob(self.store, self.entity).history()


def run_to_end(
    spark: SparkSession,
    landing_path: str,
    entity: Entity,
    root: str,
    files_per_batch: int | None = None,
    with_history: bool = False,
) -> StreamingSilver:
    """Stream everything currently in ``landing_path`` through the silver job."""
    job = StreamingSilver(TableStore(spark, root), entity, with_history)
    stream = landing_stream(spark, landing_path, entity, files_per_batch)
    query = job.start(stream, f"{root}/_stream_checkpoint/{entity.name}")
    query.awaitTermination()
    return job

