"""Shards of near-equal size by histogram sort.

Rows are ordered by a 60-bit hash of their text and then a 60-bit hash of their
id. To cut that order into shards of equal bytes, each pass counts the exact
bytes in 4096 equal key ranges around every boundary that is still open and
keeps the range that the boundary falls into, until the bytes below every
splitter are within the tolerance. Only these counts reach the driver. Then rows
are exchanged once, by shard and cell.

Rows with equal texts follow each other in the order, so a group of copies stays
in one shard unless that would break the tolerance. NULL texts count as empty.
Rows equal in both text and id cannot be told apart and share a shard.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored
from stratum.llm.text import whole

DIGIT_BITS = 12
KEY_BITS = 60
LEVELS = 2 * KEY_BITS // DIGIT_BITS
ROWS_IN_CELL = 100_000


def _key(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - KEY_BITS)


@dataclass(frozen=True)
class _Boundary:
    """The key range that one boundary between shards lies in."""

    target: float
    first: int = 0
    second: int = 0
    below: int = 0


def _above(level: int) -> tuple[Column, Column]:
    """The two keys' leading bits that the first ``level`` digits make up."""
    first = KEY_BITS - DIGIT_BITS * min(level, LEVELS // 2)
    second = KEY_BITS - DIGIT_BITS * max(0, level - LEVELS // 2)
    return tuple(
        F.shiftleft(F.shiftright(key, bits), bits) if bits < KEY_BITS else F.lit(0).cast("long")
        for key, bits in ((F.col("text_key"), first), (F.col("id_key"), second))
    )


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The least ``(text_key, id_key)`` of every shard but the first.

    ``tolerance`` is the allowed error of the bytes below a splitter, as a share
    of one shard.
    """
    total = rows.agg(F.sum("size")).collect()[0][0] or 0
    allowed = tolerance * total / shards
    wanted = [_Boundary(total * i / shards) for i in range(1, shards)] if total else []
    found = []
    for level in range(1, LEVELS + 1):
        if not wanted:
            break
        first, second = _above(level - 1)
        ranges = sorted({(b.first, b.second) for b in wanted})
        inside = F.lit(False)
        for a, b in ranges:
            inside = inside | ((first == a) & (second == b))
        first, second = _above(level)
        counted = rows.where(inside).groupBy(first.alias("a"), second.alias("b"))
        cells: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {r: [] for r in ranges}
        outer = KEY_BITS - DIGIT_BITS * (level - 1)
        for a, b, size, n in counted.agg(F.sum("size"), F.count("*")).collect():
            if level <= LEVELS // 2:
                parent = ((a >> outer) << outer, 0)
            else:
                outer_id = 2 * KEY_BITS - DIGIT_BITS * (level - 1)
                parent = (a, (b >> outer_id) << outer_id)
            cells[parent].append((a, b, size, n))
        still = []
        for boundary in wanted:
            inner = sorted(cells[(boundary.first, boundary.second)])
            ends = list(accumulate((c[2] for c in inner), initial=boundary.below))
            k = min(bisect_left(ends, boundary.target), len(inner)) - 1
            k = max(k, 0)
            low, high = boundary.target - ends[k], ends[k + 1] - boundary.target
            if min(low, high) <= allowed or inner[k][3] == 1 or level == LEVELS:
                a, b = inner[k][:2]
                found.append((a, b) if low <= high else _after(a, b, level))
            else:
                still.append(_Boundary(boundary.target, inner[k][0], inner[k][1], ends[k]))
        wanted = still
    return sorted(found)


def _after(a: int, b: int, level: int) -> tuple[int, int]:
    """The least key above the range that starts at ``(a, b)``."""
    if level <= LEVELS // 2:
        return a + (1 << (KEY_BITS - DIGIT_BITS * level)), 0
    return a, b + (1 << (2 * KEY_BITS - DIGIT_BITS * level))


def balanced_shards(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 24,
    tolerance: float = 0.005,
    columns: tuple[Column, ...] = (),
) -> DataFrame:
    """Give each row a ``shard`` and a gapless ``slot`` in it.

    The result holds ``doc_id, size``, the given ``columns`` (expressions over
    ``docs``), ``shard`` and ``slot``. An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), size.cast("long").alias("size"), *columns,
            _key(whole(F.col(text_col))).alias("text_key"), _key(F.col(id_col)).alias("id_key"),
        ),
        "shard-keys",
    )
    above = [
        ((F.col("text_key") > a) | ((F.col("text_key") == a) & (F.col("id_key") >= b))).cast("int")
        for a, b in splitters(rows, shards, tolerance)
    ]
    n_cells = max(1, rows.count() // (shards * ROWS_IN_CELL))
    placed = rows.withColumn("shard", sum(above, F.lit(0))).withColumn("cell", F.col("id_key") % n_cells)
    cells = placed.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy("text_key", "id_key")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "cell"])
        .withColumn("slot", (F.col("start") + F.col("place")).cast("long"))
        .drop("text_key", "id_key", "cell", "start", "place")
    )
