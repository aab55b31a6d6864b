"""Removal of passages that an earlier document already has.

A window is 13 words in a row. Every word covered by a window that also starts in
a document with a smaller id is removed; windows are judged on the input.

1. Each window is represented by its anchor, the least hash of the 5-word runs in
   it. Equal windows have equal anchors, and neighbouring windows mostly share
   one. Anchors found in several documents mark the candidates.
2. Candidate windows are cut out as short passages, each with its anchor, and
   equal passages are put together with the least id that has them.
3. Passages are sharded by anchor. For each shard an Aho-Corasick automaton over
   words is compiled from the windows of its passages, and the passages are
   streamed through it to find which of their windows occur in earlier documents.
   An anchor with more passages than an automaton should hold (a phrase that many
   documents have between other words) is spread by the windows themselves: Spark
   finds the least document of each window.
4. The findings are joined back to every occurrence and cut out of the texts.

Everything moves through shuffles by anchor, passage or document id. A passage
that very many documents share is put together before the shuffle and meets its
occurrences in a join that adaptive execution can split.

NULL and empty texts have no words and stay as they are. Texts under 13 words are
never cut. Rows that share an id count as one document. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.exact_duplicates import md5
from stratum.llm.shingles import run_hashes, word_hashes
from stratum.llm.storage import broadcast_if_small, stored
from stratum.llm.text import bind

WINDOW = 13
RUN = 5
RUNS = WINDOW - RUN + 1
PASSAGES_IN_AUTOMATON = 20_000


def _anchors(words: list[bytes]) -> np.ndarray:
    """The anchor of each window, in order."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    runs = run_hashes(word_hashes(words), RUN)
    least = runs[: len(words) - WINDOW + 1].copy()
    for i in range(1, RUNS):
        np.minimum(least, runs[i : len(least) + i], out=least)
    return least.view(np.int64)


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().split()


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, anchors``: the different anchors of each document."""
    for batch in batches:
        found = [np.unique(_anchors(_words(x))) for x in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "anchors"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of up to 9 windows that share an anchor of the document's ``recurring`` ones.

    ``windows`` has a bit for each window of the passage.
    """
    names = ["anchor", "piece", "doc_id", "start", "windows", "passage"]
    for batch in batches:
        for doc, text, recurring in zip(batch["doc_id"].to_pylist(), batch["text"], batch["recurring"], strict=True):
            words = _words(text)
            anchors = _anchors(words)
            wanted = np.isin(anchors, recurring.values.to_numpy())
            if not wanted.any():
                continue
            begins = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
            sizes = np.diff(np.r_[begins, len(anchors)])
            begins, sizes = begins[wanted[begins]], sizes[wanted[begins]]
            pieces = -(-sizes // RUNS)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(begins, pieces) + nth * RUNS
            windows = np.minimum(np.repeat(sizes, pieces) - nth * RUNS, RUNS)
            ends = (starts + windows + WINDOW - 1).tolist()
            passages = [b" ".join(words[i:k]) for i, k in zip(starts.tolist(), ends, strict=True)]
            columns = [
                anchors[starts], word_hashes(passages).view(np.int64), np.full(len(starts), doc), starts.astype(np.int32),
                (1 << windows) - 1,
            ]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(passages, pa.binary())], names)


def _repeats(passages: list[tuple[int, int, int, bytes]]) -> list[int]:
    """For each ``(anchor, piece, first_doc, passage)`` a bit for each window that an earlier document has."""
    numbers: dict[bytes, int] = {}
    keys = [tuple(numbers.setdefault(w, len(numbers)) for w in p[3].split(b" ")) for p in passages]
    first: dict[tuple[int, ...], int] = {}
    for key, (_, _, doc, _) in zip(keys, passages, strict=True):
        for i in range(len(key) - WINDOW + 1):
            window = key[i : i + WINDOW]
            if doc < first.get(window, doc + 1):
                first[window] = doc
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, doc in first.items():
        automaton.add_word(window, doc)
    automaton.make_automaton()
    return [
        sum(1 << (end - WINDOW + 1) for end, doc in automaton.iter(key) if doc < own)
        for key, (_, _, own, _) in zip(keys, passages, strict=True)
    ]


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``repeated`` to passages that come sorted by anchor.

    An anchor with one passage only has nothing to compare. The others (and those
    at the ends of a batch, whose anchor may go on) are gathered, anchor by anchor,
    until there are enough for an automaton.
    """

    names = ["anchor", "piece", "first_doc", "repeated"]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*(r[:3] for r in rows), strict=True), _repeats(rows)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    rows: list[tuple] = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        same = np.r_[True, anchors[1:] == anchors[:-1], True]
        alone = ~(same[1:] | same[:-1])
        single = batch.filter(pa.array(alone))
        none = pa.array(np.zeros(len(single), np.int64))
        yield pa.RecordBatch.from_arrays([*single.columns[:3], none], names)
        others = batch.filter(pa.array(~alone))
        for row in zip(*(c.to_pylist() for c in others.columns), strict=True):
            if len(rows) >= PASSAGES_IN_AUTOMATON and rows[-1][0] != row[0]:
                yield compared(rows)
                rows = []
            rows.append(row)
    if rows:
        yield compared(rows)


def _located_by_window(different: DataFrame) -> DataFrame:
    """The columns of ``_located`` for passages of any number, without gathering those of an anchor."""

    def digests(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
        return F.transform(starts, lambda i: md5(F.array_join(F.slice(words, i, F.lit(WINDOW)), " ")))

    words = F.split(F.col("passage").cast("string"), " ")
    windows = stored(
        different.select("anchor", "piece", "first_doc", F.posexplode(bind(words, digests)).alias("nth", "window")),
        "crowded-windows",
    )
    least = windows.groupBy("window").agg(F.min("first_doc").alias("least_doc"))
    bit = F.when(F.col("least_doc") < F.col("first_doc"), F.expr("shiftleft(1L, nth)")).otherwise(F.lit(0).cast("long"))
    return windows.join(least, "window").groupBy("anchor", "piece", "first_doc").agg(F.bit_or(bit).alias("repeated"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the windows out whose starts ``found`` holds as ``start, repeated`` bits."""
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, found in zip(batch["text"], batch["found"], strict=True):
            words = _words(text)
            gone = np.zeros(len(words) + 1, np.int32)
            for part in found.as_py() or ():
                for i in range(RUNS):
                    if part["repeated"] >> i & 1:
                        gone[part["start"] + i] += 1
                        gone[part["start"] + i + WINDOW] -= 1
            kept = np.cumsum(gone)[:-1] == 0
            counts.append(len(words))
            removed.append(len(words) - int(kept.sum()))
            texts.append(b" ".join(w for w, k in zip(words, kept.tolist(), strict=True) if k).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = PASSAGES_IN_AUTOMATON
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text`` (words joined by one space).

    Anchors with more than ``crowd`` passages are compared window by window.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    anchored = stored(texts.mapInArrow(_anchored, "doc_id long, anchors array<long>"), "anchors")
    entries = anchored.select("doc_id", F.explode("anchors").alias("anchor"))
    spread = entries.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    recurring = stored(spread.where(F.col("low") < F.col("high")).select("anchor"), "recurring-anchors")
    wanted = stored(
        entries.join(recurring, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("recurring")),
        "document-anchors",
    )
    passages = stored(
        texts.join(wanted, "doc_id").mapInArrow(
            _passages, "anchor long, piece long, doc_id long, start int, windows long, passage binary"
        ),
        "passages",
    )
    crowded = stored(passages.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    any_crowded = not crowded.isEmpty()

    def different(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("anchor", "piece", "passage").agg(F.min("doc_id").alias("first_doc"))
        return found.select("anchor", "piece", "first_doc", "passage")

    others = passages.join(broadcast_if_small(crowded), "anchor", "left_anti") if any_crowded else passages
    located = stored(
        different(others).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_located, "anchor long, piece long, first_doc long, repeated long"),
        "located-passages",
    )
    if any_crowded:
        inside = passages.join(broadcast_if_small(crowded), "anchor", "left_semi")
        located = located.unionByName(stored(_located_by_window(different(inside)), "located-crowded-passages"))
    repeated = F.when(F.col("doc_id") > F.col("first_doc"), F.col("windows")).otherwise(F.col("repeated"))
    found = (
        passages.select("anchor", "piece", "doc_id", "start", "windows")
        .join(located, ["anchor", "piece"])
        .select("doc_id", F.struct("start", repeated.alias("repeated")).alias("part"))
        .where(F.col("part.repeated") != 0)
        .groupBy("doc_id")
        .agg(F.collect_list("part").alias("found"))
    )
    return texts.join(stored(found, "repeated-windows"), "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
