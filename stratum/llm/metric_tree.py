"""An M-tree over vectors: pages of entries that know their distance to the page's parent.

Inner products become distances by one more coordinate that gives all indexed
vectors the same length: the nearer a vector is to the query (whose further
coordinate is zero), the greater their inner product. A page holds up to
``CAPACITY`` entries. An inner entry has a router (one of the vectors below), the
child page and a radius that covers everything below. As all distances obey the
triangle inequality, an entry whose stored distance to the parent differs too much
from the query's is passed over without computing its own.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

CAPACITY = 512
FAN = 16


@dataclass
class Page:
    """``refs`` are ids of vectors in a leaf and numbers of child pages elsewhere."""

    leaf: bool
    refs: np.ndarray
    vectors: np.ndarray
    heights: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray


def heights(vectors: np.ndarray, length: float) -> np.ndarray:
    """The further coordinate that brings each vector to ``length``."""
    return np.sqrt(np.maximum(0, length * length - np.square(vectors, dtype=float).sum(axis=1)))


def distances(vectors: np.ndarray, high: np.ndarray, to: np.ndarray, to_high: float) -> np.ndarray:
    return np.sqrt(np.square(vectors - to, dtype=float).sum(axis=1) + np.square(high - to_high))


def build(ids: np.ndarray, vectors: np.ndarray, length: float) -> list[Page]:
    """All pages of a tree, the root first."""
    high = heights(vectors, length)
    pages: list[Page] = []

    def grow(rows: np.ndarray, parent: int | None) -> int:
        number = len(pages)
        pages.append(None)
        far = np.zeros(len(rows)) if parent is None else distances(vectors[rows], high[rows], vectors[parent], high[parent])
        if len(rows) <= CAPACITY:
            pages[number] = Page(True, ids[rows], vectors[rows], high[rows], far, np.zeros(len(rows)))
            return number
        routers, nearest, least = [int(rows[0])], np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
        for turn in range(FAN):
            own = distances(vectors[rows], high[rows], vectors[routers[turn]], high[routers[turn]])
            nearest[own < least] = turn
            least = np.minimum(own, least)
            if turn + 1 < FAN:
                routers.append(int(rows[np.argmax(least)]))
        groups = [rows[nearest == i] for i in range(FAN)]
        if max(map(len, groups)) == len(rows):
            groups, routers = np.array_split(rows, FAN), [int(x[0]) for x in np.array_split(rows, FAN)]
        kept = [i for i in range(FAN) if len(groups[i])]
        routers = np.array([routers[i] for i in kept])
        radii = [distances(vectors[groups[i]], high[groups[i]], vectors[r], high[r]).max() for i, r in zip(kept, routers, strict=True)]
        children = [grow(groups[i], r) for i, r in zip(kept, routers, strict=True)]
        to = np.zeros(len(kept)) if parent is None else distances(vectors[routers], high[routers], vectors[parent], high[parent])
        pages[number] = Page(False, np.array(children), vectors[routers], high[routers], to, np.array(radii))
        return number

    if len(ids):
        grow(np.arange(len(ids)), None)
    return pages


class Best:
    """The ``k`` greatest scores found so far; ties go to the smaller id."""

    def __init__(self, k: int, floor: int | None = None):
        self.k, self.floor = k, floor
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """A lower score can't be among the best any more."""
        own = self.scores[-1] if len(self.scores) == self.k else -np.inf
        return own if self.floor is None else max(own, self.floor)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        if not enough.any():
            return
        scores, ids = np.r_[self.scores, scores[enough]], np.r_[self.ids, ids[enough]]
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]


def search(pages: list[Page], query: np.ndarray, own: int, best: Best, length: float) -> int:
    """Put the query's best vectors into ``best``, the nearest pages first.

    ``own`` is an id that takes no part. Returns how many vectors were compared.
    """
    norm = float(np.square(query, dtype=float).sum())
    # Rounding of distances must not hide a vector that ties with the last place.
    slack = 1e-6 * (length + np.sqrt(norm)) + 1e-9
    reach = lambda: np.sqrt(max(0.0, norm + length * length - 2 * best.least)) + slack
    heap, compared = [(0.0, 0, None)] if pages else [], 0
    while heap:
        bound, number, from_parent = heapq.heappop(heap)
        limit = reach()
        if bound > limit:
            break
        page = pages[number]
        vectors, refs, radii = page.vectors, page.refs, page.radii
        if from_parent is not None:
            near = np.abs(from_parent - page.to_parent) - radii <= limit
            if not near.all():
                vectors, refs, radii = vectors[near], refs[near], radii[near]
        compared += len(refs)
        scores = vectors @ query
        if page.leaf:
            others = refs != own
            best.add(*((scores, refs) if others.all() else (scores[others], refs[others])))
            continue
        far = np.sqrt(np.maximum(0, norm + length * length - 2 * scores.astype(float)))
        least = np.maximum(0, far - radii)
        for at in np.flatnonzero(least <= limit).tolist():
            heapq.heappush(heap, (float(least[at]), int(refs[at]), float(far[at])))
    return compared
