"""A support vector machine on gapped character subsequences.

Two words are alike as far as they share subsequences of four characters that
span at most eight; every skipped character lowers a subsequence's weight by the
factor ``SKIPPED``. So ``id-iot`` and ``idxiot`` stay close to ``idiot``. The
machine is trained on Nyström features, that is on similarities to landmark words,
and its decision is then a weighted sum of these similarities. As the kernel is an
inner product, that sum folds into one table with a weight for each subsequence (by
a hash of its characters).

Labels belong to whole texts, and a text is toxic if one of its words is. So the
machine learns in rounds: each round trains on the words that make texts toxic
as far as is known, and then lets every toxic text name its worst word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np

SPAN = 8
SKIPPED = 0.6
CLASSES = 64
_PAD = "\0" * (SPAN - 1)
_OFFSETS = [(*offsets, SKIPPED ** (offsets[-1] - 3)) for offsets in combinations(range(1, SPAN), 3)]
TABLE_BITS = 20
LANDMARKS = 512
ROUNDS = 3
EVIDENCE = 14.0
COMMON = 0.01
MINED = 50_000
TAUGHT = 150
FALSE_ALARM = 5.0
STEEPNESS = 12.0
DOUBTFUL = 98
HIGHEST_LIMIT = 0.93
TOLERANCE = 0.02
LONGEST = 24


def _classes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character classes of all words with gaps between them, each word's start, and its norm."""
    words = [f"^{word}$" for word in words]
    points = np.frombuffer((_PAD.join(words) + _PAD).encode("utf-32-le"), np.uint32)
    letter = (points >= 97) & (points <= 122)
    classes = np.where(letter, points - 97, 26 + points % (CLASSES - 27))
    classes[points == 0] = CLASSES - 1
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(sizes + len(_PAD))[:-1]])
    norm = sum(w * w * np.maximum(sizes - c, 0) for *_, c, w in _OFFSETS)
    return classes.astype(np.uint32), starts, np.sqrt(np.maximum(norm, 1e-9))


def _slots(classes: np.ndarray, a: int, b: int, c: int) -> np.ndarray:
    """Table slots of the subsequences at these offsets, from each character on."""
    n = len(classes) - c
    four = ((classes[:n] * CLASSES + classes[a : n + a]) * CLASSES + classes[b : n + b]) * CLASSES + classes[c:]
    return four * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)


class _Subsequences:
    """The subsequences of some words, found once for several tables of weights."""

    def __init__(self, words: list[str]):
        classes, self.starts, self.norm = _classes(words)
        inside = classes != CLASSES - 1
        self.found = [
            (c, _slots(classes, a, b, c), np.float32(w) * (inside[:-c] & inside[c:])) for a, b, c, w in _OFFSETS
        ]
        self.size = len(classes)

    def weigh(self, table: np.ndarray) -> np.ndarray:
        """For each word the sum of its subsequences' weights in ``table``, over the word's norm."""
        total = np.zeros(self.size, np.float32)
        for c, slots, weight in self.found:
            total[:-c] += weight * table[slots]
        return np.add.reduceat(total, self.starts) / self.norm

    def compare(self, profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The similarity of each word to each landmark, given the landmarks' profiles."""
        return np.hstack([self._compare(profiles[i : i + 64]) for i in range(0, len(profiles), 64)])

    def _compare(self, profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        used = np.unique(np.concatenate([slots for slots, _ in profiles]))
        place = np.full(1 << TABLE_BITS, -1, np.int32)
        place[used] = np.arange(len(used))
        weights = np.zeros((len(used), len(profiles)), np.float32)
        for i, (slots, own) in enumerate(profiles):
            weights[place[slots], i] = own
        near = np.zeros((len(self.starts), len(profiles)), np.float32)
        for _, slots, weight in self.found:
            at = np.flatnonzero((place[slots] >= 0) & (weight > 0))
            if len(at):
                word = np.searchsorted(self.starts, at, side="right") - 1
                first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                near[word[first]] += np.add.reduceat(weight[at, None] * weights[place[slots[at]]], first)
        return near / self.norm[:, None]


def _weighted(words: list[str], table: np.ndarray, part: int = 5_000) -> np.ndarray:
    parts = [words[i : i + part] for i in range(0, len(words), part)]
    return np.concatenate([_Subsequences(x).weigh(table) for x in parts])


def _profile(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The table slots of a landmark's subsequences, and their weights over its norm."""
    classes, _, norm = _classes([word])
    inside = classes != CLASSES - 1
    found = [(_slots(classes, a, b, c)[inside[:-c] & inside[c:]], w) for a, b, c, w in _OFFSETS]
    slots, place = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
    weights = np.bincount(place, np.concatenate([np.full(len(x), w) for x, w in found]), len(slots))
    return slots, (weights / norm[0]).astype(np.float32)


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-1) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method; the last is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    loss = lambda w: ridge * w @ w + cost @ np.square(np.maximum(0, 1 - y * (x @ w)))
    w, now = np.zeros(x.shape[1]), np.inf
    for _ in range(50):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        step = np.linalg.solve((a.T * c) @ a + ridge * np.eye(len(w)), (a.T * c) @ y[inside]) - w
        best = min((loss(w + t * step), t) for t in (1, 0.5, 0.25, 0.1, 0.02))
        if not best[0] < now * (1 - 1e-6):
            break
        now, w = best[0], w + best[1] * step
    return w


def _suspects(docs: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words that are, or have a part that is, found almost only in toxic texts, in ``COMMON`` of them at least, and too often for chance.

    The evidence of a part is its log-likelihood ratio against being spread over
    all texts alike.
    """
    seen, parts = {True: Counter(), False: Counter()}, {}
    for words, bad in zip(docs, toxic, strict=True):
        for word in words:
            if word not in parts:
                marked = f"^{word}$"
                parts[word] = {marked[i : i + n] for n in (5, 7) for i in range(len(marked) - n + 1)} | {marked}
        seen[bool(bad)].update(set().union(*(parts[word] for word in words)))
    prior = toxic.mean()

    def telling(part: str) -> bool:
        bad, good = seen[True][part], seen[False][part]
        share = bad / (bad + good)
        if share < 0.9 or bad < COMMON * toxic.sum():
            return False
        rest = good * np.log((1 - share) / (1 - prior)) if good else 0
        return bad * np.log(share / prior) + rest > EVIDENCE

    strong = {part for part in seen[True] if telling(part)}
    return {word for word, own in parts.items() if own & strong}


@dataclass(frozen=True)
class ToxicWords:
    """Scores texts by their most toxic word."""

    table: np.ndarray
    bias: float
    slope: float
    offset: float
    doubt: float = np.inf

    def margins(self, words: list[str]) -> np.ndarray:
        """How toxic each word is.

        A word between ``doubt`` and the limit is judged again without each of its letters
        in turn, so one inserted letter doesn't hide an insult.
        """
        if not words:
            return np.zeros(0)
        margins = _weighted(words, self.table) + self.bias
        limit = -self.offset / self.slope
        near = [i for i in np.flatnonzero((margins > self.doubt) & (margins < limit)) if 4 < len(words[i]) <= LONGEST]
        shorter = [words[i][:k] + words[i][k + 1 :] for i in near for k in range(1, len(words[i]) - 1)]
        if shorter:
            starts = np.cumsum([0, *(len(words[i]) - 2 for i in near[:-1])])
            again = np.maximum.reduceat(_weighted(shorter, self.table) + self.bias, starts)
            margins[near] = np.maximum(margins[near], again)
        return margins

    def probability(self, margin: float | np.ndarray) -> np.ndarray:
        """The score of a text whose most toxic word has this margin."""
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


NO_WORD = -1.0


def _machine(bad: Counter, clean: list[str], usual: Counter, hard: list[str]) -> tuple[np.ndarray, float]:
    """The table and bias of a machine that tells ``bad`` words from ``clean`` ones."""
    half = LANDMARKS // 2
    landmarks = list(dict.fromkeys([w for w, _ in bad.most_common(half)] + (hard or clean)[:half]))
    words = [w for w, _ in bad.most_common(TAUGHT)]
    compared = _Subsequences(landmarks + words + clean)
    profiles = [_profile(w) for w in landmarks]
    near = compared.compare(profiles).astype(float)
    own, near = near[: len(landmarks)], near[len(landmarks) :]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    kept = values > 1e-5 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    y = np.r_[np.ones(len(words)), -np.ones(len(clean))]
    share, often = np.sqrt([bad[w] for w in words]), np.sqrt([1 + min(usual[w], 100) for w in clean])
    w = _svm(near @ project, y, 1000 * np.r_[2 * share / share.sum(), 5 * often / often.sum()])
    table = np.zeros(1 << TABLE_BITS, np.float32)
    for share, (slots, own) in zip(project @ w[:-1], profiles, strict=True):
        table[slots] += np.float32(share) * own
    return table, float(w[-1])


def _limit(most: np.ndarray, toxic: np.ndarray) -> float:
    """The margin from which on a text counts as toxic: the lowest of those that are nearly best.

    Texts often hold several bad words, so a higher limit would miss those with a weak one.
    The margin of words that were taught is about 1, so the limit stays below that.
    """
    order = np.argsort(most)
    margins, bad = most[order], toxic[order]
    missed = np.r_[0, np.cumsum(bad)] / max(1, bad.sum())
    alarms = 1 - np.r_[0, np.cumsum(~bad)] / max(1, (~bad).sum())
    loss = missed + FALSE_ALARM * alarms
    best = int(np.flatnonzero(loss <= loss.min() + TOLERANCE)[0])
    edges = np.r_[margins[0] - 0.1, margins, margins[-1] + 0.1]
    return min(HIGHEST_LIMIT, float((edges[best] + edges[best + 1]) / 2))


def train(docs: list[list[str]], toxic: np.ndarray, seed: int = 0) -> ToxicWords:
    """Learn from the different words of labelled texts.

    The first bad words are those with a part that is typical of toxic texts. Clean
    texts contribute random words and those that the last round scored highest. Every
    fourth text is kept out of all this and sets the limit between clean and toxic
    scores.
    """
    empty = ToxicWords(np.zeros(1 << TABLE_BITS, np.float32), NO_WORD, 1.0, -2.0)
    if toxic.all() or not toxic.any():
        return empty
    apart = np.arange(len(docs)) % 4 == 3
    learned = [(words, bad) for words, bad, out in zip(docs, toxic, apart, strict=True) if not out]
    suspects = _suspects([words for words, _ in learned], np.array([bad for _, bad in learned]))
    bad_texts = [words for words, bad in learned if bad]
    usual = Counter(w for words, bad in learned if not bad for w in words)
    counts = Counter(w for words in bad_texts for w in words if w in suspects)
    if not counts:
        return empty
    random = np.random.default_rng(seed)
    good = sorted(usual.keys() - suspects)
    hard: list[str] = []
    for turn in range(ROUNDS):
        drawn = [good[i] for i in random.choice(len(good), min(len(good), 3000), replace=False)]
        table, bias = _machine(counts, [*dict.fromkeys(hard + drawn)], usual, hard)
        mined = [good[i] for i in random.choice(len(good), min(len(good), MINED), replace=False)]
        margins = _weighted(mined, table)
        if turn + 1 == ROUNDS:
            break
        hard = list(dict.fromkeys([mined[i] for i in np.argsort(-margins)[:1500]] + hard))
        known = sorted({w for words in bad_texts for w in words} - usual.keys())
        margin = dict(zip(known, (_weighted(known, table) + bias).tolist(), strict=True)) if known else {}
        worst = [max((w for w in words if w in margin), key=margin.__getitem__, default=None) for words in bad_texts]
        named = Counter(w for w in worst if w is not None and margin[w] > 0)
        counts |= named
    checked = [i for i in np.flatnonzero(apart) if docs[i]]
    words = sorted({w for i in checked for w in docs[i]})
    limit, doubt = 0.0, float(np.percentile(margins, DOUBTFUL)) + bias
    for _ in range(2):
        # The second time, words near the first limit are judged without single letters too.
        model = ToxicWords(table, bias, STEEPNESS, -STEEPNESS * limit, doubt)
        if len({bool(toxic[i]) for i in checked}) < 2:
            break
        margin = dict(zip(words, model.margins(words).tolist(), strict=True))
        limit = _limit(np.array([max(map(margin.__getitem__, docs[i])) for i in checked]), toxic[checked])
    return ToxicWords(table, bias, STEEPNESS, -STEEPNESS * limit, doubt)
