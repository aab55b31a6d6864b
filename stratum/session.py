"""Session settings and the shared work folder.

Everything the pipeline persists between steps (silver versions, history,
progress records, streaming checkpoints) lives under the folder named by
``spark.checkpoint.dir``, which on a cluster is a shared file system path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the pipeline relies on: UTC so timestamps format the same on every
# executor, microsecond Parquet timestamps so cursor filters skip row groups,
# and adaptive execution for skewed joins (the guest customer, the carrier bag
# product and the busiest store each carry a large share of rows). Rows of over 50
# columns, those of the wide table, are read without whole-stage code generation:
# with it, the same read takes from a little longer to several times as long.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.maxFields": "50",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when none is configured: a machine-local fallback would silently
    break on a cluster, where executors cannot see the driver's disk.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that persist state"
        )
    return path.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's persisted state under the checkpoint dir."""
    return f"{checkpoint_dir(spark)}/stratum/{name}-{uuid.uuid4().hex[:12]}"
