"""Broadcasting only what is proven small.

A broadcast side is copied to every executor, so it must have a bound that does
not grow with the data. ``bounded_broadcast`` measures the side first and only
hints a broadcast when the count is within the bound; beyond it the planner
(with adaptive skew handling) chooses a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a side that is safe to broadcast: one row per sync run for a few
# decades of five-minute syncs, or a few hundred thousand dimension rows.
DEFAULT_MAX_ROWS = 2_000_000


def has_checkpoint_dir(df: DataFrame) -> bool:
    return bool(df.sparkSession.sparkContext.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small frame once and cut its lineage (reliable checkpoint).

    Without a configured checkpoint folder the frame is returned unchanged and
    is recomputed by each action that uses it.
    """
    if has_checkpoint_dir(df):
        return df.checkpoint(eager=True)
    return df


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    small = materialize(df)
    rows = small.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(small)
    return small
