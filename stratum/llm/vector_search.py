"""Exact search for the vectors with the greatest inner products.

1. Up to ``BALLS`` vectors serve as centres, and every vector goes to the nearest
   one. A ball with more than ``TREE`` vectors is divided among several trees.
2. Each tree is built in one task as an M-tree (``metric_tree``) and stored page
   by page.
3. Every query first searches one tree of its own ball. Its last place so far then
   rules out all balls that are too far away, and the query goes to the trees of the
   others. In a tree the nearest pages are searched first, until no page can hold a
   better vector.

Each answer is exact; the trees only decide what needn't be compared. Queries meet
a tree in blocks of bounded size. Equal vectors tie in every answer, so of each
only the ``k`` + 1 smallest ids are indexed, whatever its number of copies.

Vectors are whole numbers, whole and equally long (see ``vectors``). Rows without an
id take no part. Rows with equal ids and vectors count once, and a query never finds
its own id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.metric_tree import Best, Page, build, distances, heights, search
from stratum.llm.storage import stored
from stratum.llm.vectors import lists, matrix

BALLS = 4096
TREE = 8192
QUERY_BLOCK = 65_536

_PAGES = (
    "ball int, part int, page int, leaf boolean, refs array<long>, vectors array<long>, heights array<double>, "
    "to_parent array<double>, radii array<double>"
)


def _few_of_equal(vectors: DataFrame, k: int) -> DataFrame:
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return vectors.dropDuplicates(["id", "vector"]).withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth")


def _centres(vectors: DataFrame, rows: int, length: int) -> np.ndarray:
    """Vectors chosen by a hash of their ids, at most ``BALLS``."""
    wanted = min(BALLS, -(-rows // TREE))
    chosen = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(wanted).select("vector").collect()
    return np.array([r[0] for r in chosen], np.int64).reshape(len(chosen), length)


def _in_balls(vectors: DataFrame, centres: np.ndarray, length: int, top: float) -> DataFrame:
    """Adds ``ball``, the nearest centre, and ``away``, the distance to it."""
    high = heights(centres, top)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], length).astype(float)
            near = x @ centres.T.astype(float) + np.outer(heights(x, top), high)
            ball = near.argmax(axis=1) if len(x) else np.zeros(0, np.int64)
            away = np.sqrt(np.square(x - centres[ball]).sum(axis=1) + np.square(heights(x, top) - high[ball]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(ball, pa.int32()), pa.array(away)], ["id", "vector", "ball", "away"]
            )

    return vectors.select("id", "vector").mapInArrow(placed, "id long, vector array<long>, ball int, away double")


def _trees(placed: DataFrame, parts: DataFrame, length: int, top: float) -> DataFrame:
    """The pages of all trees."""

    def grown(rows: pa.Table) -> pa.Table:
        pages = build(rows["id"].to_numpy(), matrix(rows["vector"], length), top)
        first = {name: pa.array([rows[name][0].as_py()] * len(pages), pa.int32()) for name in ("ball", "part")}
        own = {f.name: [getattr(p, f.name) for p in pages] for f in fields(Page)}
        own["vectors"] = [v.reshape(-1) for v in own["vectors"]]
        return pa.table(first | {"page": pa.array(range(len(pages)), pa.int32())} | own)

    spread = placed.join(F.broadcast(parts), "ball").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    return spread.select("ball", "part", "id", "vector").groupBy("ball", "part").applyInArrow(grown, _PAGES)


def _searched(trees: DataFrame, queries: DataFrame, blocks: int, length: int, top: float, k: int) -> DataFrame:
    """``query_id, ids, scores``: the best of one tree for each row of ``queries`` (``ball, part, query_id, query, floor``)."""
    # Products of vectors no longer than ``top`` are whole numbers that these types hold exactly.
    exact = np.float32 if top * top < 2**23 else np.float64 if top * top < 2**52 else np.int64

    def found(pages: pa.Table, asked: pa.Table) -> pa.Table:
        pages = pages.sort_by("page")
        columns = [pages[f.name].to_pylist() if f.name == "leaf" else [np.array(x) for x in pages[f.name].to_pylist()] for f in fields(Page)]
        tree = [Page(*values) for values in zip(*columns, strict=True)]
        for page in tree:
            page.vectors = page.vectors.reshape(-1, length).astype(exact)
        rows = []
        for own, query, floor in zip(asked["query_id"].to_pylist(), matrix(asked["query"], length).astype(exact), asked["floor"].to_pylist(), strict=True):
            best = Best(k, floor)
            search(tree, query, own, best, top)
            rows.append((own, best.ids, best.scores.astype(np.int64)))
        names = ["query_id", "ids", "scores"]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    copies = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) if blocks > 1 else trees.withColumn("block", F.lit(0))
    keys = ["ball", "part", "block"]
    return copies.groupBy(keys).cogroup(queries.withColumn("block", block).groupBy(keys)).applyInArrow(
        found, "query_id long, ids array<long>, scores array<long>"
    )


def _other_balls(first: DataFrame, balls: list, centres: np.ndarray, length: int, top: float) -> DataFrame:
    """A row for each tree that may still improve a query's answer."""
    high = heights(centres, top)
    radii, parts = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for ball, count, radius in balls:
        radii[ball], parts[ball] = radius, count

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("ball", "part", "row")}
            floors = batch["floor"].to_pylist()
            for row, (query, floor, home) in enumerate(zip(matrix(batch["query"], length), floors, batch["ball"].to_pylist(), strict=True)):
                norm = float(np.square(query, dtype=float).sum())
                limit = np.inf if floor is None else np.sqrt(max(0.0, norm + top * top - 2 * floor)) + 1e-6 * (top + np.sqrt(norm)) + 1e-9
                near = np.flatnonzero((distances(centres, high, query, 0.0) - radii <= limit) & (parts > 0))
                ball = np.repeat(near, parts[near])
                part = np.arange(len(ball)) - np.repeat(np.cumsum(parts[near]) - parts[near], parts[near])
                new = (ball != home) | (part != 0)
                out["ball"].append(ball[new])
                out["part"].append(part[new])
                out["row"].append(np.full(int(new.sum()), row))
            if floors:
                ball, part, row = (pa.array(np.concatenate(x), pa.int32()) for x in out.values())
                yield pa.RecordBatch.from_arrays(
                    [ball, part, *(batch[c].take(row) for c in ("query_id", "query", "floor"))],
                    ["ball", "part", "query_id", "query", "floor"],
                )

    return first.select("query_id", "query", "floor", "ball").mapInArrow(
        sent, "ball int, part int, query_id long, query array<long>, floor long"
    )


def nearest(vectors: DataFrame, queries: DataFrame, length: int, k: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` greatest inner products of each query, ties to the smaller id.

    Both tables have the columns ``id long`` and ``vector array<long>``, with vectors
    of ``length`` numbers.
    """
    some = F.col("id").isNotNull()
    vectors = stored(_few_of_equal(vectors.where(some).select("id", "vector"), k), "vectors")
    queries = queries.where(some).select("id", "vector").dropDuplicates(["id"])
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, top = vectors.agg(F.count("*"), F.sqrt(F.max(square))).collect()[0]
    if not rows:
        return vectors.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.col("id").alias("score"))
    centres = _centres(vectors, rows, length)
    placed = stored(_in_balls(vectors, centres, length, top), "vectors-in-balls")
    parts = placed.groupBy("ball").agg(F.ceil(F.count("*") / TREE).cast("int").alias("parts"), F.max("away").alias("radius"))
    parts = stored(parts, "balls")
    trees = stored(_trees(placed, parts, length, top), "tree-pages")
    asked = stored(_in_balls(queries, centres, length, top), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.select("ball", F.lit(0).alias("part"), F.col("id").alias("query_id"), F.col("vector").alias("query"))
    home = stored(_searched(trees, asked.withColumn("floor", F.lit(None).cast("long")), blocks, length, top, k), "first-answers")
    last = F.when(F.size("scores") == k, F.element_at("scores", -1))
    known = asked.join(home.select("query_id", last.alias("floor")), "query_id", "left")
    balls = [tuple(r) for r in parts.select("ball", "parts", "radius").collect()]
    others = _searched(trees, _other_balls(known, balls, centres, length, top), blocks, length, top, k)
    answers = home.unionByName(others).select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("a"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    answers = answers.select("query_id", F.col("a.ids").alias("id"), F.col("a.scores").alias("score"))
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
