"""Continuous change capture from operational tables into the landing layer.

A rate stream serves as the poll clock: every micro-batch polls each source
table for rows changed since its stored checkpoint and up to the poll time,
appends them to the landing table stamped with the poll time as
``synced_at``, and only then advances the checkpoint (see
``stratum.sources.cdc``). A poll that fails is retried from the old
checkpoint; rows it had already appended come back as replays, which the
silver upsert absorbs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratum.schemas import Entity
from stratum.sources.cdc import ChangeCapture
from stratum.sources.landing import landing_path


class StreamingChangeCapture:
    """Polls ``sources`` (entity -> frame factory) into ``landing_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[Entity, Callable[[], DataFrame]],
        landing_dir: str,
        state_root: str,
    ):
        self.spark = spark
        self.sources = sources
        self.landing_dir = landing_dir
        self.capture = ChangeCapture(spark, state_root)

    def poll(self, upper: datetime | None = None) -> dict[str, int]:
        """One poll of every source; returns the rows appended per table."""
        upper = upper or datetime.now(timezone.utc)
        appended = {}
        for entity, source in self.sources.items():
            appended[entity.name] = self.capture.run(
                source(), entity, landing_path(self.landing_dir, entity), upper=upper
            )
        return appended

    def start(self, checkpoint_location: str, interval: str = "1 minute") -> StreamingQuery:
        """Poll on every trigger of a rate stream until stopped."""
        clock = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        return (
            clock.writeStream.foreachBatch(lambda _batch, _id: self.poll())
            .option("checkpointLocation", checkpoint_location)
            .trigger(processingTime=interval)
            .start()
        )
