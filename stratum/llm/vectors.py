"""Column helpers for embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def grid(vector: Column, steps: int, origin: int = 0) -> Column:
    """Each component as the number of whole steps of ``1 / steps``, counted from ``-origin``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + F.lit(origin).cast("long"))


def padded(vectors: DataFrame, column: str = "vector") -> tuple[DataFrame, int]:
    """``vectors`` with shorter ones filled up with zeros, and their common length."""
    length = vectors.agg(F.max(F.size(column))).collect()[0][0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(column))
    return vectors.withColumn(column, F.concat(F.col(column), zeros)), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """An Arrow list column of equally long lists as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as an Arrow list column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).reshape(-1)))
