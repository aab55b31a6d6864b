"""Byte-pair encoding with a SentencePiece vocabulary by a table of prefixes.

A sequence of pieces is the encoding of a text exactly when each two neighbours
stay apart if encoded together. So every prefix of a text has one last piece: of
the pieces that end there, the one that is compatible with the last piece of the
prefix before it. An automaton over the vocabulary finds the pieces that end at
each character, the table keeps the last piece of every prefix, and the ids are
read off backwards from the end.

No piece continues past a space mark, so texts are encoded in chunks from one
space mark to the next, and the ids of recent chunks are remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property

import ahocorasick
import sentencepiece

SPACE = "▁"
NEVER = float("inf")
# Entries of the tables that only save time: chunks in each of two generations, and pairs of pieces.
REMEMBERED_CHUNKS = 150_000
REMEMBERED_PAIRS = 500_000


class PieceEncoder:
    """Encodes and decodes like the library, with begin and end ids and no sampling."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        library = self.library
        self._special = {
            i
            for i in range(library.get_piece_size())
            if library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        }
        self._ids = {library.id_to_piece(i): i for i in range(library.get_piece_size()) if i not in self._special}
        if any(SPACE in piece.lstrip(SPACE) for piece in self._ids):
            raise ValueError("the vocabulary has pieces that continue past a space mark")
        self._rank = {piece: -library.get_score(i) for piece, i in self._ids.items()}
        self._apart: dict[tuple[int, int], bool] = {}
        self._chunks: dict[str, bytes] = {}
        self._older_chunks: dict[str, bytes] = {}
        self._edges = array("I", [library.bos_id()]).tobytes(), array("I", [library.eos_id()]).tobytes()

    def _merges(self, piece: str) -> list[tuple[int, int, float]] | None:
        """The merges that build a piece, as (start, end, order); None if they build another result.

        A merge that waits for a later one is done right after it, so its order
        is the greatest rank among itself and the merges below it.
        """
        cuts, order, done = list(range(len(piece) + 1)), {}, []
        while len(cuts) > 2:
            ranks = [self._rank.get(piece[cuts[k] : cuts[k + 2]], NEVER) for k in range(len(cuts) - 2)]
            k = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[k] == NEVER:
                return None
            a, b, c = cuts[k : k + 3]
            order[a, c] = max(ranks[k], order.get((a, b), 0), order.get((b, c), 0))
            done.append((a, c, order[a, c]))
            del cuts[k + 1]
        return done

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """All pieces that encode to themselves, with the parts that end or begin them.

        ``_ends[id]`` lists the parts at the end of a piece, from its last
        character to the whole, each with the order in which it is merged into the
        next one; ``_begins[id]`` does so for its beginning.
        """
        found, self._ends, self._begins = ahocorasick.Automaton(), {}, {}
        for piece, i in self._ids.items():
            merges = self._merges(piece)
            if merges is None:
                continue
            n = len(piece)
            ends = [(n - 1, n, 0)] + [m for m in merges if m[1] == n]
            begins = [(0, 1, 0)] + [m for m in merges if m[0] == 0]
            after = [m[2] for m in ends[1:]] + [NEVER]
            self._ends[i] = [(piece[m[0] :], t) for m, t in zip(ends, after, strict=True)]
            after = [m[2] for m in begins[1:]] + [NEVER]
            self._begins[i] = [(piece[: m[1]], t) for m, t in zip(begins, after, strict=True)]
            found.add_word(piece, (i, n))
        found.make_automaton()
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces next to each other are encoded as these two pieces.

        Follows the parts on both sides of the border as they grow, and looks for
        a merge across the border that comes before the next merge on either side.
        Of equal ranks the merge further left comes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            ends, begins, i, k = self._ends[left], self._begins[right], 0, 0
            known = True
            while True:
                (a, grows_left), (b, grows_right) = ends[i], begins[k]
                across = self._rank.get(a + b, NEVER)
                if across < grows_left and across <= grows_right and across != NEVER:
                    known = False
                    break
                if grows_left == grows_right == NEVER:
                    break
                if grows_left <= grows_right:
                    i += 1
                else:
                    k += 1
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, (piece, size) in self._automaton.iter(text):
            start = end + 1 - size
            before = last[start]
            if last[end + 1] is None and (start == 0 or (before is not None and self._stay_apart(before[0], piece))):
                last[end + 1] = piece, size
        ids, at = [], len(text)
        while at:
            piece, size = last[at]
            ids.append(piece)
            at -= size
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk; characters outside the vocabulary become their bytes' pieces."""
        ids: list[int] = []
        known = ""
        for char in chunk:
            if char in self._ids:
                known += char
                continue
            ids += self._known(known)
            known = ""
            ids += (self.library.piece_to_id(f"<0x{b:02X}>") for b in char.encode())
        return array("I", ids + self._known(known)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        known, parts = self._chunks, [self._edges[0]]
        for chunk in _CHUNKS.findall(self.library.normalize(text)):
            ids = known.get(chunk)
            if ids is None:
                ids = self._older_chunks.get(chunk) or self._chunk(chunk)
                if len(chunk) <= 64:
                    if len(known) >= REMEMBERED_CHUNKS:
                        self._older_chunks, self._chunks = known, {}
                        known = self._chunks
                    known[chunk] = ids
            parts.append(ids)
        parts.append(self._edges[1])
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        return self.library.decode(array("I", ids).tolist())


_CHUNKS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
