"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors of whole numbers are centred on their mean and projected on the leading
eigenvectors of their covariance, each scaled to variance 1. Spark adds up the
sums and the products of centred vectors in two passes over the table; only the
covariance, whose size depends on the vectors' length alone, reaches the driver,
where ``spectrum`` finds its eigenvectors.

Directions without variance can't be scaled to 1 and give no component, so equal
vectors give none. An empty table gives an empty result. Repeated rows count as
often as they occur. Vectors are expected to be whole and equally long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.spectrum import leading
from stratum.llm.vectors import lists, matrix

COMPONENTS = 32


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: ``n`` vectors with these ``sums``, and the components as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    variance: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, which is a whole number."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.n @ (self.directions / np.sqrt(self.values))

    @property
    def explained(self) -> list[float]:
        """Share of the whole variance that each component has."""
        return (self.values / self.variance).tolist()


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str, length: int) -> np.ndarray:
    """The sum of ``part`` (a matrix) over all batches of vectors."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch["vector"], length))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), lists(total)], ["i", "row"])

    rows = vectors.select("vector").mapInArrow(summed, f"i long, row array<{kind}>")
    cells = rows.select("i", F.posexplode("row").alias("k", "x")).groupBy("i", "k").agg(F.sum("x")).collect()
    if not cells:
        return np.zeros((0, 0))
    out = np.zeros((max(c[0] for c in cells) + 1, max(c[1] for c in cells) + 1), np.int64 if kind == "long" else float)
    for i, k, x in cells:
        out[i, k] = x
    return out


def fit(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Learn the mean and up to ``components`` leading directions of ``vector`` (whole numbers)."""
    sums = _added_up(vectors, lambda x: np.r_[x.sum(axis=0), len(x)][None, :], "long", length)
    if not sums.size:
        return Whitening(0, np.zeros(length, np.int64), np.zeros(0), np.zeros((length, 0)), 0.0)
    n, sums = int(sums[0, -1]), sums[0, :-1]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _added_up(vectors, products, "double", length) / n
    values, directions = leading((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, values, directions, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, length: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    if not len(model.values):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.apply(x), np.ones(len(x))])
        return white.T @ white

    total = _added_up(vectors, products, "double", length) / model.n
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def _squares(offsets: np.ndarray) -> pa.Array:
    """Exact sums of squares; NULL where one doesn't fit 64 bits."""
    top = int(np.abs(offsets).max(initial=0))
    if top * top * offsets.shape[1] < 1 << 63:
        return pa.array((offsets * offsets).sum(axis=1), pa.int64())
    exact = (offsets.astype(object) ** 2).sum(axis=1)
    return pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())


def whiten(vectors: DataFrame, length: int, model: Whitening, id_col: str = "vec_id") -> DataFrame:
    """``id, deviation, whitened`` of each vector.

    ``whitened`` has a value for each component. ``deviation`` is the squared length
    of ``n`` times the vector's distance from the mean.
    """
    kind = vectors.schema[id_col].dataType.simpleString()

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], length)
            columns = [batch["id"], _squares(model.offsets(x)), lists(model.apply(x))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    rows = vectors.select(F.col(id_col).alias("id"), "vector")
    return rows.mapInArrow(applied, f"id {kind}, deviation long, whitened array<double>")
