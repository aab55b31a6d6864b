"""Hashes of words and of runs of words, for whole texts at a time.

Words are runs of characters other than ASCII white space, which is where
``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words, by the position of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= _FACTOR
        total += hashes[i : n + i]
    total ^= total >> np.uint64(29)
    total *= _MIX
    return total ^ (total >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's different shingles, with A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words))], np.uint64)
    return np.unique(run_hashes(word_hashes(words), size))
