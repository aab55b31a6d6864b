"""Exact duplicates by a 128-bit content hash.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as
the empty text. Rows are grouped by the MD5 of that form. In every group with
several rows the texts' bytes are then compared, and a group that holds
different texts is split by the texts themselves.

Only ids and digests of all rows are shuffled; texts move for rows whose digest
occurs more than once. Rows with a NULL id are grouped like others and lose to
any row with an id. In the report, repeated rows are all kept or all dropped
together; ``drop_duplicates`` leaves one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.rows import keep_decided
from stratum.llm.storage import broadcast_if_small, stored
from stratum.llm.text import ascii_lower


def md5(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep`` says which id of a group of equal texts stays: ``smallest`` or
    ``largest``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("norm"))
    texts = texts.withColumn("hash", content_hash(F.col("norm")))
    digests = stored(
        texts.select("doc_id", "hash", F.unhex(F.sha2("norm", 256)).alias("sha")), "text-digests"
    )
    repeated = digests.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    repeated = broadcast_if_small(stored(repeated, "repeated-digests"))
    members = texts.join(repeated, "hash")
    compared = members.groupBy("hash").agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
    collided = stored(compared.where(F.col("low") != F.col("high")).select("hash"), "collided-digests")

    def decided(rows: DataFrame, key: str) -> DataFrame:
        groups = rows.groupBy(key).agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        return rows.join(groups, key).select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )

    if collided.isEmpty():
        return decided(digests, "hash")
    apart = texts.join(collided, "hash").withColumn("sha", F.unhex(F.sha2("norm", 256)))
    return decided(digests.join(collided, "hash", "left_anti"), "hash").unionByName(decided(apart, "norm"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One document of each group of equal texts, with its columns unchanged."""
    groups = duplicate_groups(docs, id_col, text_col, keep).where(F.col("group_size") > 1)
    decided = groups.select("doc_id", F.unhex("text_sha256").alias("digest"), "kept")
    return keep_decided(docs, docs[id_col], F.unhex(F.sha2(ascii_lower(docs[text_col]), 256)), decided)
