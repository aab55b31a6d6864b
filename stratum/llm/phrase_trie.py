"""Counts of short phrases in a trie of word ids with hash containers at its ends.

Every word of a text adds one path: itself and up to two words that follow. So one
entry counts a phrase and all its beginnings. Entries lie in hash containers; one
that grows too large bursts into several by the words at its depth, or moves one
word deeper when all its entries share that word. The trie therefore stays shallow
where phrases are rare and grows where many begin alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

BITS = 21
WORD = (1 << BITS) - 1
BURST = 32_768
PARTS = 8


class Node:
    """Children by ranges of word ids, at the depth that ``shift`` gives; each is a container or a deeper node."""

    def __init__(self, shift: int = 2 * BITS, container: Counter | None = None):
        self.shift = shift
        self.starts = np.zeros(0, np.int64)
        self.children: list[Counter | Node] = [container if container is not None else Counter()]

    def add(self, paths: np.ndarray) -> None:
        """Count packed paths: three word ids of ``BITS`` bits, zero where a piece of text ends."""
        place = np.searchsorted(self.starts, paths >> self.shift & WORD, side="right")
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange(1, len(self.children) + 1))
        parts = np.split(paths[order], ends[:-1])
        for i in range(len(parts) - 1, -1, -1):
            child = self.children[i]
            if isinstance(child, Node):
                child.add(parts[i])
            else:
                child.update(parts[i].tolist())
                if len(child) > BURST:
                    self._burst(i)

    def _burst(self, i: int) -> None:
        full = self.children[i]
        paths, counts = np.fromiter(full, np.int64, len(full)), np.fromiter(full.values(), np.int64, len(full))
        words = paths >> self.shift & WORD
        different = np.unique(words)
        if len(different) == 1:
            self.children[i] = Node(self.shift - BITS, full)
            return
        cuts = np.unique(np.sort(words)[len(words) * np.arange(1, PARTS) // PARTS])
        cuts = cuts[cuts > different[0]] if cuts[-1] > different[0] else different[1:2]
        place = np.searchsorted(cuts, words, side="right")
        inside = [place == k for k in range(len(cuts) + 1)]
        self.children[i : i + 1] = [Counter(dict(zip(paths[x].tolist(), counts[x].tolist(), strict=True))) for x in inside]
        self.starts = np.insert(self.starts, i, cuts)

    def containers(self) -> Iterator[Counter]:
        for child in self.children:
            if isinstance(child, Node):
                yield from child.containers()
            else:
                yield child


def spill(roots: dict[str, Node], keep: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Empty whole containers, those with the fewest repeats first, until ``keep`` entries are left.

    Gives ``name, paths, counts`` for each root that lost entries.
    """
    held = [(sum(c.values()) / len(c), i, name, c) for name, root in roots.items() for i, c in enumerate(root.containers()) if c]
    left, chosen = sum(len(c) for *_, c in held), {}
    for _, _, name, container in sorted(held, key=lambda x: x[:3]):
        if left <= keep:
            break
        left -= len(container)
        chosen.setdefault(name, []).append(container)
    for name, containers in chosen.items():
        size = sum(map(len, containers))
        paths = np.fromiter((path for c in containers for path in c), np.int64, size)
        counts = np.fromiter((n for c in containers for n in c.values()), np.int64, size)
        for container in containers:
            container.clear()
        yield name, paths, counts
