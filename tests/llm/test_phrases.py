"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stratum.llm import collocations, phrase_trie

PIECES = re.compile(r"[.,;:!?\x0A-\x0D]")
WORD = re.compile(r"[^\x20\x09]+")


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in map(WORD.findall, PIECES.split(lower)):
            words[lang or "und"] += len(piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(piece[i : i + n]) for i in range(len(piece) - n + 1))
    out = []
    for lang, own in counts.items():
        found = []
        for phrase, a in own.items():
            longer = [n for other, n in own.items() if len(other) == 3 and n >= least and phrase in (other[:2], other[1:])]
            if len(phrase) == 1 or a < least or 100 * max(longer, default=0) >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("entries", [300, 1_000_000])
def test_collocations_equal_a_plain_count(spark, monkeypatch, entries):
    """Made-up texts; the small limit makes tries burst and spill all the time."""
    monkeypatch.setattr(phrase_trie, "BURST", 40)
    monkeypatch.setattr(collocations, "ENTRIES", entries)
    monkeypatch.setattr(collocations, "TOKENS", 500)
    monkeypatch.setattr(collocations, "VOCABULARY", 60)
    monkeypatch.setattr(collocations, "PARTITION_BYTES", 4000)
    rng = random.Random(4)
    lexicon = ["a", "b", "A", "é", "\x1c", "über", "New", "York", *(f"w{i}" for i in range(60))]
    prose = lambda n: "".join(rng.choice(lexicon) + rng.choice(["  ", " ", "\t", " ", ", ", ".\n", " "]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None]), prose(rng.randint(1, 80)) + "new York city x y", "p", 1) for _ in range(120)]
    rows += [("en", None, "p", 1), ("de", "", "p", 1), ("en", " \n", "p", 1), ("en", "a " * 3000, "p", 1)] + rows[:5]
    frame = spark.createDataFrame(rows, "lang string, text string, phrase string, count long").repartition(3)
    got = collocations.collocations(frame, least=4, top=50)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 50)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_trie_moves_deeper_when_all_paths_share_a_word(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 10)
    path = lambda *words: sum(w << phrase_trie.BITS * (2 - i) for i, w in enumerate(words))
    paths = np.array([path(5, i % 3, i) for i in range(1, 100)] * 2)
    root = phrase_trie.Node()
    for _ in range(3):
        root.add(paths)
    assert sum(isinstance(child, phrase_trie.Node) for child in root.children) == 1
    total = Counter()
    for container in root.containers():
        total.update(container)
    assert total == {p: 6 for p in set(paths.tolist())}
