"""Licence notices in documents, by word bigrams.

Every line, sentence, paragraph and whole text is normalised (lower case, letters
and digits only) and compared with notice templates by the Dice coefficient of
their sets of word bigrams. A passage of n bigrams can only reach a coefficient t
with templates of t / (2 - t) * n to (2 - t) / t * n bigrams, so all other
templates are skipped.

A passage that reaches t has at least t / (2 - t) of a template's bigrams, hence
one of any choice of slightly more than the rest. The longest-worded ones are each
template's marks: texts without any mark hold no notice and are passed over. Where
a mark occurs, the stretch of the template's length around it is compared too,
which finds notices inside longer passages and in source comments.

NULL, empty and one-word texts match nothing. Of equally similar templates the
first by name wins. A notice repeated in a document is reported once per
different passage, and repeated rows are each reported. A stretch is only reported
where no better match has the same words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.licence_notices import NOTICES
from stratum.llm.text import bind, whole

NOT_WORD = r"[^\p{L}\p{N}]+"
LEAST_SIMILARITY = 0.8


def _notice_words(notice: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", notice.lower()) if w]


def notice_bigrams(notice: str) -> list[tuple[str, str]]:
    """Different word bigrams of a template, in order."""
    found = _notice_words(notice)
    return list(dict.fromkeys(zip(found, found[1:], strict=False)))


def _marks(notices: tuple[tuple[str, str], ...], least: float) -> dict[tuple[str, str], set[tuple[int, int]]]:
    """Bigrams of which each passage like a template has one, with their places: ``(offset, words of the template)``."""
    places = defaultdict(set)
    for _, notice in notices:
        found, bigrams = _notice_words(notice), notice_bigrams(notice)
        needed = math.ceil(len(bigrams) * least / (2 - least) - 1e-9)
        rarest = sorted(bigrams, key=lambda b: (-min(map(len, b)), -len(b[0] + b[1])))[: len(bigrams) - needed + 1]
        for i, bigram in enumerate(zip(found, found[1:], strict=False)):
            if bigram in rarest:
                places[bigram].add((i, len(found)))
    return places


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _hash(bigram: tuple[str, str]) -> Column:
    return F.xxhash64(*map(F.lit, bigram))


def _bigrams(found: Column) -> Column:
    """64-bit hashes of the different word bigrams."""
    pairs = F.transform(found, lambda x, i: F.when(i > 0, F.xxhash64(F.get(found, i - 1), x)))
    return F.array_distinct(F.slice(pairs, F.lit(2), F.size(found) - 1))


def _stretches(text: Column, marks: dict[tuple[str, str], set[tuple[int, int]]]) -> Column:
    """``start, stop, passage`` of each stretch of a template's length around a mark."""
    places = F.create_map(
        *(
            x
            for bigram, found in marks.items()
            for x in (_hash(bigram), F.array(*(F.struct(F.lit(i).alias("at"), F.lit(n).alias("n")) for i, n in sorted(found))))
        )
    )

    def placed(tokens: Column) -> Column:
        def around(pair: Column, i: Column) -> Column:
            return F.transform(
                F.try_element_at(places, pair),
                lambda p: F.struct(
                    F.greatest(i - p["at"], F.lit(0)).alias("start"), (i - p["at"] + p["n"]).alias("stop")
                ),
            )

        def pairs(words: Column) -> Column:
            return F.transform(F.slice(words, 2, F.size(words)), lambda x, i: F.xxhash64(F.get(words, i), x))

        words = F.transform(tokens, lambda x: F.regexp_replace(F.lower(x), NOT_WORD, ""))
        spans = F.array_distinct(F.flatten(F.filter(F.transform(bind(words, pairs), around), lambda x: x.isNotNull())))
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                s["stop"].alias("stop"),
                F.regexp_replace(
                    F.array_join(F.slice(tokens, s["start"] + 1, s["stop"] - s["start"]), ""), r"[\s#*/]+$", ""
                ).alias("passage"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)), placed)


def _without_repeats(found: Column) -> Column:
    """The matches without stretches that repeat a better match.

    That is one of the same licence that overlaps the stretch, or a closer one of
    another licence that has most of its words.
    """

    def rank(x: Column) -> Column:
        return F.struct(x["match"]["distance"], x["start"] - x["stop"], x["start"])

    def repeats(x: Column, other: Column) -> Column:
        inside = F.contains(other["passage"], x["passage"]) | F.contains(x["passage"], other["passage"])
        shared = F.least(other["stop"], x["stop"]) - F.greatest(other["start"], x["start"])
        mostly = (2 * shared > x["stop"] - x["start"]) & (other["match"]["distance"] < x["match"]["distance"])
        overlaps = (shared > 0) & (rank(other) < rank(x))
        same = other["match"]["licence"] == x["match"]["licence"]
        return F.when(other["start"].isNull(), same & inside).otherwise(F.when(same, overlaps).otherwise(mostly))

    return F.filter(found, lambda x: x["start"].isNull() | ~F.exists(found, lambda other: repeats(x, other)))


def licence_passages(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    least: float = LEAST_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per passage that states a licence: ``doc_id, licence, similarity, passage``."""
    templates = [(name, notice_bigrams(notice)) for name, notice in notices]
    reach = (2 - least) / least
    longest = int(max(len(b) for _, b in templates) * reach)
    marks = _marks(notices, least)

    def marked(found: Column) -> Column:
        return F.when(F.size(found) >= 2, F.arrays_overlap(_bigrams(found), F.array(*map(_hash, marks))))

    def compared(bigrams: Column) -> Column:
        """The nearest template, or NULL below ``least``."""
        n = F.size(bigrams)
        nearest = F.array_min(F.array(*(_distance(bigrams, n, reach, *t) for t in templates)))
        return F.when(n <= longest, F.get(F.filter(F.array(nearest), lambda x: x["distance"] <= 1 - least + 1e-9), F.lit(0)))

    def matches(found: Column) -> Column:
        return F.when(F.size(found) >= 2, bind(_bigrams(found), compared))

    def matched(part: Column) -> Column:
        match = bind(_words(part["passage"]), matches)
        return F.struct(*(part[x].alias(x) for x in ("start", "stop", "passage")), match.alias("match"))

    text = F.col("text")
    nowhere = F.lit(None).cast("int")
    passages = F.array_distinct(
        F.concat(F.split(text, "\n"), F.split(text, r"(?<=[.!?])\s+"), F.split(text, r"\n\s*\n"), F.array(text))
    )
    passages = F.transform(passages, lambda x: F.struct(nowhere.alias("start"), nowhere.alias("stop"), x.alias("passage")))
    found = F.filter(F.transform(F.concat(passages, _stretches(text, marks)), matched), lambda x: x["match"].isNotNull())
    rows = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    rows = rows.where(bind(_words(text), marked)).select("doc_id", F.explode(bind(found, _without_repeats)).alias("found"))
    return rows.select(
        "doc_id", "found.match.licence", (1 - F.col("found.match.distance")).alias("similarity"), "found.passage"
    )


def _distance(bigrams: Column, n: Column, reach: float, name: str, template: list[tuple[str, str]]) -> Column:
    """1 minus the Dice coefficient, or 1 for a template that is too short or too long."""
    size = len(template)
    common = F.size(F.array_intersect(bigrams, F.array(*map(_hash, template))))
    fits = (n * reach >= size) & (n <= size * reach)
    return F.struct(F.when(fits, 1 - 2 * common / (n + size)).otherwise(1.0).alias("distance"), F.lit(name).alias("licence"))
