"""Choice of single rows by their id and a digest of their text.

An id alone may be missing or shared by different texts, so it doesn't tell which
row is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import broadcast_if_small, stored


def keep_decided(docs: DataFrame, doc_id: Column, digest: Column, decided: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decided`` (``doc_id, digest, kept``) drops.

    Of kept rows that ``decided`` holds several times, any one stays. Rows that it
    doesn't hold all stay.
    """
    counts = decided.groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    chosen = stored(counts.where(~F.col("kept") | (F.col("copies") > 1)), "decided-rows")

    def joined(rows: DataFrame, how: str) -> DataFrame:
        rows = broadcast_if_small(rows)
        return docs.join(rows, doc_id.eqNullSafe(rows["doc_id"]) & (digest == rows["digest"]), how)

    others, repeated = joined(chosen, "left_anti"), chosen.where("kept")
    if repeated.isEmpty():
        return others
    copies = joined(repeated, "left_semi").select(F.struct("*").alias("row"), doc_id.alias("id"), digest.alias("digest"))
    return others.unionByName(copies.dropDuplicates(["id", "digest"]).select("row.*"))
