"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import stored


def _least(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link ``a, b``; the component is its least id.

    Alternates between tying a node's greater neighbours and its smaller ones to
    its least neighbour, until every node hangs on the least of its component. The
    number of rounds grows with the logarithm of the table; a node with very many
    links is never gathered in one place.
    """
    tree = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    tree, before = stored(tree, "links"), None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).collect()[0]
        if state == before:
            return tree.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                tree.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        greater = _least(both).where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")
        ).distinct()
        smaller = _least(greater)
        tree = stored(
            smaller.select("u", F.col("m").alias("v"))
            .unionByName(smaller.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(),
            "links",
        )
