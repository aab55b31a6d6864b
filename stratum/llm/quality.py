"""Quality rules run as a short-circuit cascade.

Each rule is a Boolean SQL expression that is true for texts it rejects. On a
bounded sample the cascade measures how long each rule takes and which share it
rejects, then tries rules in order of rejection per second, so most bad texts
meet a cheap rule first and skip the rest. The order changes only the cost: a
text is kept when no rule rejects it, whatever the order.

NULL and empty texts have no words and are rejected by ``few_words``. Repeated
rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import bind, whole, words

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = r"[#*$%&|<>]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Bounds of the sample that orders the rules: rows, and bytes of a text in it.
SAMPLE_ROWS = 500
SAMPLE_TEXT_BYTES = 32_768


def symbol_count(text: Column) -> Column:
    found = whole(text)
    return F.length(found) - F.length(F.regexp_replace(found, SYMBOLS, ""))


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(whole(text), "\n"), lambda x: F.rlike(x, F.lit(NOT_SPACE)))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        marked = F.transform(
            ordered,
            lambda x, k: F.when(
                (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]), x["i"]
            ),
        )
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    def total(begins: Column) -> Column:
        spans = F.transform(
            begins,
            lambda s, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(begins, k + 1) - s, F.lit(WINDOW_WORDS))),
        )
        return F.aggregate(spans, F.lit(0), lambda a, x: a + x)

    return bind(ranked, lambda r: bind(starts(r), total))


def repeated_words(found: Column) -> Column:
    """Words in windows of 8 words that the same text holds at least twice.

    ``found`` is the array of the text's words. Windows are compared by a 64-bit
    hash of their words. Most texts don't even repeat four words in a row, which
    is found out first.
    """

    def joined(part: Column, width: int) -> Column:
        """Hashes of windows of 2 * width words from those of width words."""
        return F.transform(part, lambda x, i: F.xxhash64(x, F.get(part, i + width)))

    def of_fours(fours: Column) -> Column:
        eights = F.slice(joined(fours, 4), F.lit(1), F.size(fours) - WINDOW_WORDS + 1)
        return F.when(F.size(F.array_distinct(fours)) == F.size(fours), F.lit(0)).otherwise(bind(eights, _covered))

    hashes = F.transform(found, lambda x: F.xxhash64(x))
    counted = bind(hashes, lambda h: bind(joined(h, 1), lambda twos: bind(joined(twos, 2), of_fours)))
    return F.when(F.size(found) <= WINDOW_WORDS, F.lit(0)).otherwise(counted)


@dataclass(frozen=True)
class Rule:
    """A named expression over a text and its array of words, true when it rejects the text."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _repetitive(text: Column, found: Column) -> Column:
    return 100 * repeated_words(found) > MAX_REPEATED_PERCENT * F.size(found)


def _mostly_repeated_lines(text: Column, found: Column) -> Column:
    return 100 * repeated_lines(text) > 30 * F.size(F.split(whole(text), "\n"))


def _symbols(text: Column, found: Column) -> Column:
    return 100 * symbol_count(text) > 10 * F.size(found)


def _shouting(text: Column, found: Column) -> Column:
    """Over 30 % of the words are capitals only, counting words of two or more letters."""
    capitals = F.regexp_count(whole(text), F.lit(r"(?<!\p{L})\p{Lu}{2,}(?!\p{L})"))
    return 100 * capitals > 30 * F.size(found)


BASE_RULES = (
    Rule("few_words", lambda text, found: F.size(found) < MIN_WORDS),
    Rule("repetitive", _repetitive),
)

STYLE_RULES = (
    Rule("symbols", _symbols),
    Rule("repeated_lines", _mostly_repeated_lines),
    Rule("shouting", _shouting),
)

RULES = BASE_RULES + STYLE_RULES


def by_rejection_per_cost(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> list[Rule]:
    """The rules, most rejected texts per second first, as measured on a sample.

    The sample is the first ``SAMPLE_ROWS`` texts of at most
    ``SAMPLE_TEXT_BYTES`` bytes that Spark finds. Without any, the order stays.
    """
    text = F.col(text_col)
    fits = docs.select(text.alias("text")).where(F.octet_length(whole(text)) <= SAMPLE_TEXT_BYTES)
    rows = fits.limit(SAMPLE_ROWS).collect()
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, "text string").coalesce(1)
    sample = sample.withColumn("words", words(F.col("text"))).cache()
    sample.count()
    scores = []
    for rule in rules:
        check = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col("words"))).alias("n"))
        check.collect()
        began = time.perf_counter()
        rejected = check.collect()[0]["n"]
        scores.append(rejected / len(rows) / (time.perf_counter() - began))
    sample.unpersist()
    return [rule for _, rule in sorted(zip(scores, rules, strict=True), key=lambda x: -x[0])]


def rejection(text: Column, found: Column, rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the text with words ``found``, NULL when all let it pass."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, found), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    text, rules = F.col(text_col), by_rejection_per_cost(docs, RULES, text_col)
    return docs.where(bind(words(text), lambda found: rejection(text, found, rules)).isNull())


def report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts and the cascade's verdict.

    ``base_failed`` is true for texts with under 20 words or with over 30 % of
    their words in repeated windows; the style rules judge the others.
    """
    style = by_rejection_per_cost(docs, STYLE_RULES, text_col)
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), words(F.col(text_col)).alias("words")
    )
    text = F.col("text")
    counted = found.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbol_count(text).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = counted.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(rejection(text, F.col("words"), style))
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )
