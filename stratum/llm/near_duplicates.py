"""Near duplicates by circulant MinHash.

A text's set of word shingles is mapped to positions of a fixed universe (the
first permutation, here a hash). One random permutation of that universe,
shifted circularly by 0, 1, 2 ..., then gives all coordinates of the signature.
Bands of four coordinates put likely pairs into buckets, and links are confirmed
on the full sets.

Texts with equal sets are one node. In each bucket all members are first
compared with the member that shares most buckets with others, which links nearly
everything at a linear cost. Buckets that still hold several components are then
compared completely, in blocks of bounded size that report at most one link per
node. So no bucket is capped and no pair of a bucket is skipped.

Rows are told apart by their id and a digest of their text, so different texts
that share an id, or have none, are judged each on its own. Texts without words
are linked with nothing. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stratum.llm.components import components
from stratum.llm.exact_duplicates import md5
from stratum.llm.rows import keep_decided
from stratum.llm.shingles import shingle_set
from stratum.llm.storage import broadcast_if_small, stored
from stratum.llm.text import whole

SHINGLE_WORDS = 5
UNIVERSE_BITS = 20
BANDS, ROWS = 20, 4
BLOCK = 500


@lru_cache(maxsize=1)
def _permutation(seed: int = 7) -> np.ndarray:
    """The random permutation, with its beginning repeated at the end for the shifts."""
    order = np.random.default_rng(seed).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    return np.concatenate([order, order[: BANDS * ROWS]])


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS`` bucket keys for each set; the sets must not be empty."""
    order = _permutation()
    places = (np.concatenate(sets) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = [np.minimum.reduceat(order[places + shift], starts).astype(np.uint64) for shift in range(BANDS * ROWS)]
    keys = []
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, np.uint64)
        for row in least[band * ROWS : (band + 1) * ROWS]:
            key = (key ^ row) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, n_shingles, content, bands`` of each row; ``content`` digests the set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(x.as_py(), SHINGLE_WORDS) for x in part["text"]]
                keys = iter(band_hashes(full) if (full := [s for s in sets if len(s)]) else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["digest"],
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "digest", "n_shingles", "content", "bands"],
                )

    return docs.mapInArrow(signed, "doc_id long, digest binary, n_shingles long, content binary, bands array<long>")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["digest"] == b["digest"])


def _nodes(signed: DataFrame) -> DataFrame:
    """``id, content, doc_id, digest``: the first row of each shingle set, numbered by document id (missing ones last)."""
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "digest")
    first = signed.where(F.col("content").isNotNull()).groupBy("content").agg(F.min(row).alias("row"))
    ordered = first.select("content", "row.doc_id", "row.digest").sort(F.asc_nulls_last("doc_id"), "content")
    return stored(ordered.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, shingles`` (packed hashes) of ``nodes``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(x.as_py(), SHINGLE_WORDS).tobytes() for x in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    wanted = docs.join(broadcast_if_small(nodes), _same_row(docs, nodes)).select("id", "text")
    return wanted.mapInArrow(packed, "id long, shingles binary").dropDuplicates(["id"])


def _alike(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    return 100 * common >= percent * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (left, right))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                keep.append(bool(_alike(int((both[1:] == both[:-1]).sum()), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right").mapInArrow(compared, "a long, b long")


def _links_in_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the components of one block, at most one for each node."""
    rows = rows.drop_duplicates("id")
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    names, column = np.unique(column[shared], return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(names), 4096):
        inside = (column >= at) & (column < at + 4096)
        held = np.zeros((len(sets), min(4096, len(names) - at)), np.float32)
        held[owner[shared][inside], column[inside] - at] = 1
        common += held @ held.T
    found = np.argwhere(np.triu(_alike(common, sizes[:, None], sizes[None, :], percent), 1))
    ids, group = rows["id"].to_numpy(), rows["component"].to_numpy().copy()
    links = []
    for i, k in found:
        if group[i] != group[k]:
            links.append((ids[i], ids[k]))
            group[group == group[k]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _remaining(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside buckets that still hold several components."""
    placed = members.join(found, "id", "left").select("id", "key", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    ).where((F.col("low") != F.col("high")) & (F.col("n") > 2))
    inside = placed.join(mixed.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")), "key")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    spread = inside.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select(
        "id", "component", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("k")
    )
    return (
        spread.join(sets, "id")
        .groupBy("key", "i", "k")
        .applyInPandas(lambda rows: _links_in_block(rows, percent), "a long, b long")
    )


def _judged(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, digest, n_shingles, component_id, kept`` of each row, and whether it has words (``linkable``)."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), md5(whole(F.col(text_col))).alias("digest")
    )
    signed = stored(_signatures(texts), "signatures")
    nodes = _nodes(signed)
    entries = stored(
        signed.join(nodes.select("id", "doc_id", "digest"), _same_row(signed, nodes)).select(
            "id", F.explode("bands").alias("key")
        ),
        "bucket-entries",
    )
    sizes = entries.groupBy("key").count().where(F.col("count") > 1)
    members = stored(entries.join(sizes, "key"), "bucket-members")
    degrees = members.groupBy("id").agg(F.sum("count").alias("degree"))
    centres = members.join(degrees, "id").groupBy("key").agg(
        F.max(F.struct("degree", (-F.col("id")).alias("least"))).alias("best")
    )
    stars = members.join(centres, "key").select((-F.col("best.least")).alias("a"), F.col("id").alias("b"))
    stars = stored(stars.where(F.col("a") != F.col("b")).distinct(), "star-pairs")
    compared = nodes.join(members.select("id").distinct(), "id").select("id", "doc_id", "digest")
    sets = stored(_sets(texts, stored(compared, "bucket-nodes")), "candidate-sets")
    links = stored(_confirmed(stars, sets, percent), "star-links")
    more = stored(_remaining(members, components(links), sets, percent), "other-links")
    found = stored(components(links.unionByName(more)), "components")
    heads = nodes.join(found.where(F.col("id") == F.col("component")), "id")
    heads = stored(heads.select("component", F.col("doc_id").alias("component_id")), "component-heads")
    placed = nodes.join(found, "id", "left").join(broadcast_if_small(heads), "component", "left").select(
        "content",
        F.col("doc_id").alias("first_id"),
        F.col("digest").alias("first_digest"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("head"),
    )
    first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    linkable = F.col("content").isNotNull()
    return signed.join(placed, "content", "left").select(
        "doc_id", "digest", "n_shingles", linkable.alias("linkable"),
        F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~linkable | (F.col("head") & first)).alias("kept"),
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets' intersection is at least ``percent`` %
    of their union; ``component_id`` is the least id reachable over links. Rows
    with equal ids and equal texts are all kept or all dropped.
    """
    return _judged(docs, percent, id_col, text_col).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates, with their columns unchanged."""
    decided = _judged(docs, percent, id_col, text_col).where("linkable").select("doc_id", "digest", "kept")
    return keep_decided(docs, docs[id_col].cast("long"), md5(whole(docs[text_col])), decided)
