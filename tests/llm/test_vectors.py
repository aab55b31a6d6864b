"""Vector search and whitening against plain numpy on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import metric_tree, vector_search, whitening
from stratum.llm.spectrum import count_above, leading, tridiagonal
from stratum.llm.vectors import grid, is_whole, padded

ODD = [None, [0.1, None, 0.2], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 1.0]]


def test_only_whole_vectors_take_part(spark):
    rows = [*enumerate(ODD), (9, [0.5, -0.01, 0.0]), (10, [1.0])]
    frame = spark.createDataFrame(rows, "id long, v array<float>").where(is_whole(F.col("v")))
    vectors, length = padded(frame.select("id", grid(F.col("v"), 64).alias("vector")))
    assert length == 3
    assert {r["id"]: r["vector"] for r in vectors.collect()} == {9: [32, -1, 0], 10: [64, 0, 0]}


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(vector_search, "TREE", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(metric_tree, "CAPACITY", 8)


def test_nearest_equals_brute_force(spark, small_trees):
    """Clusters, ties, and one vector that a third of all rows share."""
    random = np.random.default_rng(3)
    centres = random.integers(-40, 40, (6, 5))
    points = centres[random.integers(0, 6, 260)] + random.integers(-3, 4, (260, 5))
    points = np.vstack([points, np.repeat(points[:1], 130, axis=0)])
    ids = random.permutation(len(points)) * 3
    frame = spark.createDataFrame(
        [(int(i), v.tolist(), "x") for i, v in zip(ids, points, strict=True)], "id long, vector array<long>, ball string"
    )
    got = vector_search.nearest(frame, frame.where("id % 4 = 0"), 5, k=7).collect()
    expected = []
    for own, query in zip(ids, points, strict=True):
        if own % 4 == 0:
            scores = points @ query
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != own][:7]
            expected += [(own, n + 1, ids[k], scores[k]) for n, k in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    few = frame.orderBy("id").limit(3)
    assert vector_search.nearest(few, few, 5, k=7).count() == 6
    assert vector_search.nearest(frame.limit(0), frame, 5).count() == 0


def test_distant_pages_are_not_compared():
    random = np.random.default_rng(1)
    points = np.repeat(random.integers(-500, 500, (40, 3)), 100, axis=0) + random.integers(-2, 3, (4000, 3))
    top = float(np.sqrt(np.square(points).sum(axis=1).max()))
    pages = metric_tree.build(np.arange(4000), points, top)
    best = metric_tree.Best(5)
    compared = metric_tree.search(pages, points[7], 7, best, top)
    scores = points @ points[7]
    scores[7] = np.iinfo(np.int64).min
    assert best.scores.tolist() == sorted(scores, reverse=True)[:5]
    assert compared < 2000


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(np.random.default_rng(0).standard_normal((80, 12)).T),
        np.diag([3.0, 3, 3, 2, 1, 1, 0]),
        np.diag([1.0, 1 + 1e-9, 0.5]),
        np.ones((5, 5)),
        np.zeros((3, 3)),
        np.array([[2.0]]),
    ],
)
def test_leading_eigenvectors(matrix):
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    expected = expected[expected > 1e-10][:8]
    values, vectors = leading(matrix, 8)
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    above = count_above(*tridiagonal(matrix), np.array([0.75, 2.5]))
    assert above.tolist() == [(np.linalg.eigvalsh(matrix) > x).sum() for x in (0.75, 2.5)]


def test_whitened_vectors_are_uncorrelated(spark):
    random = np.random.default_rng(2)
    points = (random.standard_normal((300, 6)) @ random.standard_normal((6, 6)) * 20).astype(int) + 1_000_000
    points[:90] = points[0]
    frame = spark.createDataFrame([(i, v.tolist(), 1.0) for i, v in enumerate(points)], "vec_id long, vector array<long>, row double")
    model = whitening.fit(frame, 6, components=4)
    rows = sorted(whitening.whiten(frame, 6, model).collect())
    white = np.array([r["whitened"] for r in rows])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    assert [r["deviation"] for r in rows] == np.square(300 * points - points.sum(axis=0)).sum(axis=1).tolist()
    assert whitening.identity_error(frame, 6, model) < 1e-9
    variances = np.sort(np.linalg.eigvalsh(np.cov(points.T, bias=True)))[::-1]
    assert np.allclose(model.explained, variances[:4] / variances.sum())


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [5, 5]) for i in range(4)], "vec_id long, vector array<long>")
    model = whitening.fit(same, 2)
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(same, 2, model).collect()] == [(0, [])] * 4
    assert whitening.identity_error(same, 2, model) == 0
    none = same.limit(0)
    assert whitening.whiten(none, 2, whitening.fit(none, 2)).count() == 0
