"""Reading the landing (bronze) layer.

Each landing table is a Parquet dataset named ``bronze_<entity>.parquet`` in a
landing folder. It is always read with its declared schema: columns added to
the source later are ignored, and files written before a column existed read
it as NULL, so schema drift never fails a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.schemas import ENTITIES, Entity


def landing_path(landing_dir: str, entity: Entity) -> str:
    return f"{landing_dir.rstrip('/')}/{entity.landing}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, entity: Entity | str) -> DataFrame:
    """One landing table, typed by its declared schema."""
    if isinstance(entity, str):
        entity = ENTITIES[entity]
    return spark.read.schema(entity.schema).parquet(landing_path(landing_dir, entity))


def read_all_landing(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {name: read_landing(spark, landing_dir, e) for name, e in ENTITIES.items()}


def conform(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast and order any frame to the entity's landing schema, dropping extras."""
    if df.schema == entity.schema:
        return df
    cols = []
    for field in entity.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_landing_files(spark: SparkSession, path: str, entity: Entity | str) -> DataFrame:
    """Every Parquet file under ``path`` read with the entity's declared schema.

    Files may differ in schema: a column the declared schema lacks is ignored,
    and a declared column a file lacks reads as NULL.
    """
    if isinstance(entity, str):
        entity = ENTITIES[entity]
    return spark.read.schema(entity.schema).parquet(path)
