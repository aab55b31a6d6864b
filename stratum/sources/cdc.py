"""Batch change capture from an operational table into the landing layer.

An extract selects the source rows with ``checkpoint < cursor <= upper``. The
upper bound is fixed before reading, so parallel readers (JDBC partitions)
agree on one consistent window and rows changed while the extract runs are
left for the next one. The stored checkpoint advances to the greatest
extracted cursor only after the rows are appended, so a failed append is
simply retried from the old checkpoint; replayed rows are absorbed by the
newest-row-per-key rule of the silver upsert.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import FLOOR, as_column
from stratum.schemas import CURSOR, RUN, Entity
from stratum.sources.landing import conform
from stratum.sources.store import RECORD_TIMESTAMP_FORMAT

CHECKPOINT = "new_checkpoint"


def changed_rows(
    source: DataFrame, checkpoint: object, upper: object, cursor: str = CURSOR
) -> DataFrame:
    """Rows changed after ``checkpoint`` and up to ``upper``; NULL cursors never."""
    c = F.col(cursor)
    return source.where((c > as_column(checkpoint)) & (c <= as_column(upper)))


def cdc_extract(
    source: DataFrame, checkpoint: object, upper: object, cursor: str = CURSOR
) -> DataFrame:
    """Changed rows plus ``new_checkpoint``, their greatest cursor (every row).

    The greatest cursor is an uncorrelated scalar subquery, computed once.
    """
    rows = changed_rows(source, checkpoint, upper, cursor)
    newest = rows.agg(F.max(cursor)).scalar()
    return rows.withColumn(CHECKPOINT, newest)


def read_jdbc_changes(
    spark: SparkSession,
    url: str,
    table: str,
    entity: Entity,
    checkpoint: object,
    upper: object,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Changed rows of an operational table read over JDBC, split by key range.

    The cursor window is pushed into the database as a filter. The key range
    is looked up first so the parallel reads split the table evenly.
    """
    props = dict(properties or {})
    base = spark.read.jdbc(url, table, properties=props)
    bounds = base.agg(F.min(entity.key), F.max(entity.key)).collect()[0]
    if bounds[0] is None:
        return changed_rows(base, checkpoint, upper).select(*entity.source_columns)
    reader = spark.read.jdbc(
        url,
        table,
        column=entity.key,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    return changed_rows(reader, checkpoint, upper).select(*entity.source_columns)


CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("checkpoint", T.TimestampType()),
        T.StructField("upper", T.TimestampType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)


class ChangeCapture:
    """Extract-and-append with a stored checkpoint per landing table.

    Checkpoints are small JSON records under ``state_root``; one record is
    added per successful extract, and the latest one is the current
    checkpoint.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state_root = state_root.rstrip("/")
        # A record of no table, so reading checkpoints never hits a missing path.
        marker = self.spark.createDataFrame([("", None, None, None)], CHECKPOINT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").option(
            "timestampFormat", RECORD_TIMESTAMP_FORMAT
        ).json(f"{self.state_root}/_marker")

    def _path(self, entity: Entity) -> str:
        return f"{self.state_root}/{entity.name}"

    def stored_checkpoint(self, entity: Entity) -> datetime | None:
        """The greatest cursor captured so far; None before the first capture."""
        rows = (
            self.spark.read.schema(CHECKPOINT_SCHEMA)
            .option("recursiveFileLookup", True)
            .option("timestampFormat", RECORD_TIMESTAMP_FORMAT)
            .json(
                f"{self.state_root}/{{_marker,{entity.name}}}"
            )
        )
        latest = rows.where(F.col("table_name") == entity.name).agg(F.max("checkpoint"))
        return latest.collect()[0][0]

    def advance(
        self, entity: Entity, checkpoint: datetime, upper: datetime, synced_at: datetime
    ) -> None:
        """Store a checkpoint; call it only after the rows up to it are appended."""
        record = self.spark.createDataFrame(
            [(entity.name, checkpoint, upper, synced_at)], CHECKPOINT_SCHEMA
        )
        stamp = synced_at.strftime("%Y%m%dT%H%M%S%f")
        record.coalesce(1).write.mode("overwrite").option(
            "timestampFormat", RECORD_TIMESTAMP_FORMAT
        ).json(f"{self._path(entity)}/at={stamp}")

    def run(
        self,
        source: DataFrame,
        entity: Entity,
        landing_path: str,
        upper: datetime | None = None,
        synced_at: datetime | None = None,
    ) -> int:
        """Append the rows changed since the stored checkpoint; returns the count.

        The first capture copies the whole table up to ``upper``, rows without a
        cursor included; later ones can't tell whether such a row changed.
        """
        upper = upper or datetime.now(timezone.utc)
        synced_at = synced_at or upper
        start = self.stored_checkpoint(entity)
        rows = conform_source(source, entity)
        if start is None:
            rows = rows.where(F.col(CURSOR).isNull() | (F.col(CURSOR) <= as_column(upper)))
        else:
            rows = changed_rows(rows, start, upper)
        batch = conform(rows.withColumn(RUN, as_column(synced_at)), entity)
        # Count and newest cursor are observed during the append itself.
        seen = Observation(f"capture_{entity.name}_{uuid.uuid4().hex}")
        batch = batch.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(CURSOR).alias("newest"))
        batch.write.mode("append").parquet(landing_path)
        stats = seen.get
        self.advance(entity, stats["newest"] or start or FLOOR, upper, synced_at)
        return int(stats["rows"])


def conform_source(source: DataFrame, entity: Entity) -> DataFrame:
    """The operational columns of ``source`` in declared order and types."""
    cols = []
    for f in entity.schema.fields:
        if f.name == RUN:
            continue
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return source.select(*cols)
