"""Phrases whose words stand together far more often than chance.

1. Each task counts the phrases of its texts in tries (``phrase_trie``), one for
   each language. When they hold too many entries, whole subtrees are written out as
   sorted runs.
2. Runs are cut by prefix, the first two words of a phrase, and every prefix
   partition is merged by one task. The number of partitions follows the size of
   the texts. A phrase that fills a third of all texts still gives one entry for
   each run.
3. Phrases that are frequent enough are scored against their parts by joins.

Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at
spaces and tabs; A-Z count as lower case. Counts, sums and scores are exact.

NULL and empty texts have no words. A NULL language is ``und``. Repeated rows count
as often as they occur. Very long texts are counted part by part. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.phrase_trie import BITS, WORD, Node, spill
from stratum.llm.shingles import word_hashes
from stratum.llm.storage import stored
from stratum.llm.text import whole

ENTRIES = 1_000_000
VOCABULARY = 1_000_000
TOKENS = 500_000
PARTITION_BYTES = 8 << 20
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
_RUN = "lang string, part int, words binary, first binary, second binary, third binary, counts binary"


class _Ids(dict):
    """Numbers words as they come; zero is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _paths(ids: np.ndarray, size: int) -> np.ndarray:
    """The paths that start at the first ``size`` of these word ids."""
    ids = np.r_[ids, 0, 0]
    first, second, third = ids[:size], ids[1 : size + 1], ids[2 : size + 2]
    packed = first << 2 * BITS | second << BITS | np.where(second == 0, 0, third)
    return packed[first != 0]


class _Words:
    """The words behind the ids, their places in byte order and their hashes."""

    def __init__(self, ids: _Ids):
        self.all = list(ids)
        order = sorted(range(len(self.all)), key=self.all.__getitem__)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(self.all))
        self.hashes = word_hashes(self.all)
        self.hashes[0] = 0


def _runs(lang: str, paths: np.ndarray, counts: np.ndarray, words: _Words, partitions: int) -> Iterator[tuple]:
    """Sorted runs of one trie's entries, a row for each prefix partition.

    Paths of one word are replaced by the word's whole count.
    """
    first, second = paths >> 2 * BITS, paths >> BITS & WORD
    totals = np.bincount(first, counts).astype(np.int64)
    single, longer = np.flatnonzero(totals), second != 0
    paths = np.r_[single << 2 * BITS, paths[longer]]
    counts = np.r_[totals[single], counts[longer]]
    first, second, third = paths >> 2 * BITS, paths >> BITS & WORD, paths & WORD
    mixed = (words.hashes[first] ^ (words.hashes[second] >> np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    part = ((mixed >> np.uint64(32)) % np.uint64(partitions)).astype(np.int32)
    rank = words.rank
    sort = np.argsort(rank[first] << 2 * BITS | rank[second] << BITS | rank[third])
    sort = sort[np.argsort(part[sort], kind="stable")]
    part, counts = part[sort], counts[sort]
    path = np.stack([first[sort], second[sort], third[sort]])
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for low, high in zip(starts, np.r_[starts[1:], len(part)], strict=True):
        used, index = np.unique(np.r_[0, path[:, low:high].reshape(-1)], return_inverse=True)
        columns = index[1:].reshape(3, -1).astype(np.int32)
        own = b" ".join(map(words.all.__getitem__, used[1:].tolist()))
        yield lang, int(part[low]), own, *(c.tobytes() for c in columns), counts[low:high].tobytes()


def _counted(partitions: int, entries: int, at_once: int, vocabulary: int) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, ids = {}, _Ids()

        def written(keep: int) -> Iterator[pa.RecordBatch]:
            words = _Words(ids)
            for lang, paths, counts in spill(tries, keep):
                for row in _runs(lang, paths, counts, words, partitions):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema=schema)

        for batch in batches:
            texts = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for at in range(0, len(own), 512):
                    tokens = b".".join(own[at : at + 512]).translate(_PLAIN).replace(b".", b" . ").split()
                    for start in range(0, len(tokens), at_once):
                        if len(ids) > vocabulary:
                            yield from written(0)
                            tries, ids = {}, _Ids()
                        part = tokens[start : start + at_once + 2]
                        numbers = np.fromiter(map(ids.__getitem__, part), np.int64, len(part))
                        tries.setdefault(lang, Node()).add(_paths(numbers, min(at_once, len(tokens) - start)))
                        if sum(len(c) for t in tries.values() for c in t.containers()) > entries:
                            yield from written(entries // 2)
        yield from written(0)

    names = [x.split()[0] for x in _RUN.split(", ")]
    schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), *((x, pa.binary()) for x in names[2:])])
    return counted


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums by key: the sums, a position of each key, and the number of each entry's key."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    starts = np.flatnonzero(new)
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return np.add.reduceat(counts[order], starts), order[starts], number


def _merged(least: int) -> Callable:
    """Merges the runs of one prefix partition into ``lang, phrase, count``.

    Counts below ``least`` are left out. The empty phrase has the number of words.
    """

    def merged(runs: pa.Table) -> pa.Table:
        own = [blob.split(b" ") for blob in runs["words"].to_pylist()]
        words = sorted(set().union(*own))
        index = dict(zip(words, range(1, len(words) + 1), strict=True))
        columns = [[], [], []]
        for i, used in enumerate(own):
            number = np.fromiter((0, *map(index.__getitem__, used)), np.int64, len(used) + 1)
            for name, column in zip(("first", "second", "third"), columns, strict=True):
                column.append(number[np.frombuffer(runs[name][i].as_py(), np.int32)])
        first, second, third = map(np.concatenate, columns)
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in runs["counts"].to_pylist()])
        size = len(words) + 1
        two, at, number = _summed(first * size + second, counts)
        phrases, found = [b""], [int(counts[second == 0].sum())]
        for k in np.flatnonzero(two >= least).tolist():
            phrases.append(words[first[at[k]] - 1] + (b" " + words[second[at[k]] - 1] if second[at[k]] else b""))
            found.append(int(two[k]))
        longer = np.flatnonzero((third != 0) & (two[number] >= least))
        if len(longer):
            three, at, _ = _summed(number[longer] * size + third[longer], counts[longer])
            for k in np.flatnonzero(three >= least).tolist():
                i = longer[at[k]]
                phrases.append(b" ".join(words[x[i] - 1] for x in (first, second, third)))
                found.append(int(three[k]))
        lang = [runs["lang"][0].as_py()] * len(found)
        return pa.table({"lang": lang, "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "count": pa.array(found, pa.int64())})

    return merged


def phrase_counts(docs: DataFrame, least: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, count`` of all phrases of one to three words that occur at least ``least`` times.

    The empty phrase has the number of all words of its language. A task holds about
    ``ENTRIES`` different paths before it writes some out.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), whole(F.col(text_col)).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    runs = texts.mapInArrow(_counted(-(-size // PARTITION_BYTES) or 1, ENTRIES, TOKENS, VOCABULARY), _RUN)
    merged = runs.groupBy("lang", "part").applyInArrow(_merged(least), "lang string, phrase string, count long")
    counts = stored(merged, "phrase-counts")
    words = counts.where(F.col("phrase") == "").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where(F.col("phrase") != "").unionByName(words)


def _ratio(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))`` in whole numbers of up to 38 digits."""
    a, left, right = (x.cast("decimal(19,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(
    docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or three words that occurs ``a`` times is cut in two where its
    parts, which occur ``l`` and ``r`` times, explain it best; its score is a million
    times ``a * a / (l * r)``. Phrases are left out that mostly (``inside_percent`` %)
    occur inside one longer phrase. ``n`` is the number of words of the language.
    """
    counts = stored(phrase_counts(docs, least, lang_col, text_col), "frequent-phrases")
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("count").alias("a"), words.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right")
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    best = F.min(F.struct(_ratio(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("best")
    scored = scored.groupBy("lang", "phrase", "a").agg(best)
    longer = phrases.where(F.size("words") > 2)
    inner = longer.select("lang", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
