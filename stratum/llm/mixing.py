"""Mixing sources by temperature.

A source with share p of all tokens gets the weight p^a / sum(p^a). The exponent
a lies between 0 (all sources alike) and 1 (their own shares) and is found by
bisection, so that the weights reach a target entropy or so that no source is
repeated more often than allowed.

The weights are realised as passes: a source that is needed 2.3 times is taken
twice whole and a third time up to 30 % of its tokens, each time in another
permutation. Every copy also gets a block of the mixed stream, in which all
sources keep their weights, and a random position inside the block.

By default the budget is the least one that uses every document at least once,
so nothing is lost. A NULL source is a source of its own. Sources without tokens
are taken once. Repeated rows are drawn together. An empty table gives an empty
result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import broadcast_if_small, stored

PROBES = 15
BUCKETS = 4096
HASH_BITS = 60


def _totals(docs: DataFrame, source: Column, tokens: Column) -> DataFrame:
    sums = docs.groupBy(source.alias("mix_source")).agg(F.sum(tokens).cast("double").alias("mix_tokens"))
    return stored(sums, "source-tokens")


def _bisect(totals: DataFrame, total: float, target_entropy: float | None, max_repeats: float) -> float:
    """The exponent, to within 1e-9.

    Each job tries ``PROBES`` exponents of the remaining interval at once. Both
    measures fall as the exponent grows.
    """
    share = F.col("mix_tokens") / total
    used = totals.where(F.col("mix_tokens") > 0)

    def measure(a: float) -> Column:
        weight = F.pow(share, F.lit(a))
        if target_entropy is None:
            return F.pow(F.max(share) / F.min(share), F.lit(1 - a))
        return F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)

    goal = max_repeats if target_entropy is None else target_entropy
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        probes = [low + (high - low) * i / (PROBES + 1) for i in range(PROBES + 2)]
        values = used.agg(*(measure(a).alias(f"p{i}") for i, a in enumerate(probes))).collect()[0]
        fits = next((i for i, v in enumerate(values) if v <= goal + 1e-12), len(probes) - 1)
        if fits == 0:
            return low
        low, high = probes[fits - 1], probes[fits]
    return high


def weights(
    docs: DataFrame,
    source: Column,
    tokens: Column,
    target_entropy: float | None = None,
    max_repeats: float = 4.0,
    budget: float | None = None,
) -> DataFrame:
    """Per source: ``mix_source, mix_tokens, mix_weight, mix_repeats``.

    ``budget`` is the number of tokens to draw. ``target_entropy`` is in nats and
    replaces the limit on repeats.
    """
    totals = _totals(docs, source, tokens)
    total = totals.agg(F.sum("mix_tokens")).collect()[0][0] or 0.0
    if not total:
        return totals.select("*", F.lit(0.0).alias("mix_weight"), F.lit(1.0).alias("mix_repeats"))
    a = _bisect(totals, total, target_entropy, max_repeats)
    share = F.col("mix_tokens") / total
    power = F.when(share > 0, F.pow(share, F.lit(a))).otherwise(0.0)
    scale, top = totals.agg(F.sum(power), F.max(share)).collect()[0]
    drawn = budget if budget is not None else total * scale * math.pow(top, 1 - a)
    weight = power / scale
    repeats = F.when(share > 0, weight * drawn / F.col("mix_tokens")).otherwise(1.0)
    return totals.select("*", weight.alias("mix_weight"), repeats.alias("mix_repeats"))


def _position(key: Column, turn: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, key), 64 - HASH_BITS)


def _cuts(docs: DataFrame, plan: DataFrame, source: Column, key: Column, tokens: Column, seed: int) -> DataFrame:
    """Per source, the last position of the permutation that its final pass takes.

    A histogram of the positions finds the bucket where the budget ends; only
    that bucket's documents are then summed up one by one.
    """
    shift = HASH_BITS - int(math.log2(BUCKETS))
    last = docs.select(source.alias("s"), key.alias("k"), tokens.alias("n")).join(
        plan.where(F.col("mix_part") > 0), F.col("s").eqNullSafe(F.col("mix_source"))
    )
    last = last.withColumn("at", _position(F.col("k"), F.col("mix_whole"), seed)).withColumn(
        "bucket", F.shiftright("at", shift)
    )
    upto = Window.partitionBy("mix_source").orderBy("bucket")
    sums = last.groupBy("mix_source", (F.col("mix_part") * F.col("mix_tokens")).alias("goal"), "bucket")
    ends = sums.agg(F.sum("n").alias("n")).withColumn("end", F.sum("n").over(upto))
    before = F.col("end") - F.col("n")
    crossing = ends.where((F.col("end") > F.col("goal")) & (before <= F.col("goal"))).select(
        F.col("mix_source").alias("c_source"), F.col("bucket").alias("c_bucket"), (F.col("goal") - before).alias("room")
    )
    crossing = broadcast_if_small(stored(crossing, "mix-crossings"))
    one_by_one = Window.partitionBy("c_source").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    inside = last.join(
        crossing, F.col("mix_source").eqNullSafe(F.col("c_source")) & (F.col("bucket") == F.col("c_bucket"))
    ).withColumn("sum", F.sum("n").over(one_by_one))
    start = F.shiftleft(F.col("c_bucket"), shift) - 1
    return inside.groupBy("c_source").agg(
        F.coalesce(F.max(F.when(F.col("sum") <= F.col("room"), F.col("at"))), F.max(start)).alias("mix_cut")
    )


def _drawn(
    docs: DataFrame,
    tokens: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    target_entropy: float | None = None,
    max_repeats: float = 4.0,
    budget: float | None = None,
    blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """``row`` (all columns of a document), ``mix_pass``, ``mix_block`` and ``mix_order`` of each copy drawn."""
    docs = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("s"), F.col(id_col).alias("k"), tokens.alias("n"))
    source, key, tokens = F.col("s"), F.col("k"), F.col("n")
    repeats = F.col("mix_repeats")
    whole = F.floor(repeats + 1e-9)
    plan = weights(docs, source, tokens, target_entropy, max_repeats, budget).select(
        "mix_source", "mix_tokens", "mix_repeats", whole.alias("mix_whole"), (repeats - whole).alias("mix_part")
    )
    plan = broadcast_if_small(stored(plan, "mix-plan"))
    cuts = _cuts(docs, plan, source, key, tokens, seed)
    passes = plan.join(cuts, F.col("mix_source").eqNullSafe(F.col("c_source")), "left").select(
        "mix_source", "mix_repeats", "mix_whole", F.coalesce("mix_cut", F.lit(-1)).alias("mix_cut")
    )
    drawn = docs.join(
        broadcast_if_small(stored(passes, "mix-passes")), source.eqNullSafe(F.col("mix_source"))
    )
    last = F.col("mix_whole") - 1 + (_position(key, F.col("mix_whole"), seed) <= F.col("mix_cut")).cast("long")
    drawn = drawn.where(last >= 0).withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    at = _position(key, F.col("mix_pass"), seed) / float(1 << HASH_BITS)
    block = F.least(F.floor(blocks * (F.col("mix_pass") + at) / repeats), F.lit(blocks - 1))
    order = F.xxhash64(F.lit(seed + 1), F.col("mix_pass"), key)
    return drawn.select("row", "mix_pass", block.cast("int").alias("mix_block"), order.alias("mix_order"))


def mix(docs: DataFrame, tokens: Column, **options: object) -> DataFrame:
    """The mixed documents, one row per copy drawn; the options are those of ``repeat``.

    Adds ``mix_pass`` (which pass over the source the copy belongs to),
    ``mix_block`` (0 to ``blocks`` - 1, 1024 by default) and ``mix_order`` (position
    inside the block). Sorting by the last two gives the training order. Columns of the
    documents with these three names are replaced.
    """
    added = ["mix_pass", "mix_block", "mix_order"]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return _drawn(docs, tokens, **options).select(*kept, *added)


def repeat(docs: DataFrame, tokens: Column, **options: object) -> DataFrame:
    """The mixed documents with their own columns only, one row per copy drawn.

    ``source_col`` and ``id_col`` name columns of the documents. The mixture is set by
    ``target_entropy`` (in nats) or ``max_repeats``, its size by ``budget`` (in tokens).
    """
    return _drawn(docs, tokens, **options).select("row.*")
