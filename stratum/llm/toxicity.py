"""Toxicity scores learned from labelled documents.

A text is as toxic as its most toxic word, judged by gapped subsequences of its
characters. Marks inside words are left out, and single letters in a row (``i d i o t``) are
also read as one word.
Only the text enters a score. The model is fitted on at most ``sample`` labelled
texts of each class; every text is scored whole. NULL and empty texts get the
score of a text without any toxic word, and repeated rows get equal scores. An empty
table gives an empty result, and without labels of both kinds every text is clean.
Other columns of the documents, whatever their names, are never read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.subsequences import NO_WORD, ToxicWords, train

SAMPLE = 2000
REMEMBERED = 500_000
_SPELLED = re.compile(r"(?<!\S)(?:\w\s){2,}\w(?!\S)")
_MARKS = re.compile(r"[\W_]+")
_STRETCHED = re.compile(r"(.)\1{2,}")


def plain(word: str) -> str:
    """A word without marks, and with at most two equal letters in a row."""
    return _STRETCHED.sub(r"\1\1", _MARKS.sub("", word))


def different_words(text: str | None) -> set[str]:
    """The different words of a text in lower case, with spelled-out words put together."""
    if not text:
        return set()
    text = text.lower()
    return {*text.split(), *("".join(x.split()) for x in _SPELLED.findall(text))}


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> ToxicWords:
    """Train on up to ``sample`` texts of each class of ``labels`` (``doc_id, toxic``).

    Which ones is decided by a hash of the id, so a rerun takes the same.
    """
    classes = [
        labels.where(F.col("toxic") == c).select(F.col("doc_id").alias("l_id"), "toxic").dropDuplicates(["l_id"])
        .orderBy(F.xxhash64("l_id"), "l_id").limit(sample)
        for c in (0, 1)
    ]
    chosen = F.broadcast(classes[0].unionByName(classes[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(chosen, F.col("id") == F.col("l_id")).select("text", "toxic").collect()
    rows = sorted(rows, key=lambda r: (r["toxic"], r["text"] or ""))
    words = [sorted({plain(w) for w in different_words(r["text"])} - {""}) for r in rows]
    return train(words, np.array([r["toxic"] for r in rows], bool))


def score(docs: DataFrame, model: ToxicWords, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score``, from 0 (clean) to 1 (toxic)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge, known = shared.value, {}
        for batch in batches:
            texts = [different_words(x.as_py()) for x in batch["text"]]
            new = list(set().union(*texts) - known.keys())
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set().union(*texts))
            known.update(zip(new, judge.margins([plain(w) for w in new]).tolist(), strict=True))
            most = np.array([max(map(known.__getitem__, t), default=NO_WORD) for t in texts])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(judge.probability(most))], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, score double")
