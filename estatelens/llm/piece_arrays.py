"""Token ids of many texts at once, gathered from arrays of pieces that were encoded before.

Texts are cut before every space that begins a word, where byte-level tokenizers cut in any case.
A piece's hash leads to one slot of a table; it is known if the bytes found there are its own, so
no two pieces can be taken for each other. Only other pieces are handled one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from estatelens.llm.pieces import LONGEST_PIECE, WORD_PATTERN, PieceTable, has_new_letters
from estatelens.llm.words import span_hashes, text_blocks

#: Slots of the table, and bytes and ids of pieces kept; the table starts anew when they are full.
SLOTS, MOST_BYTES, MOST_IDS = 1 << 21, 1 << 26, 1 << 25

#: First bytes of white space, other than those of ASCII, begin further characters too; no cut is made there.
_SPACE_MAY_FOLLOW = np.zeros(256, bool)
_SPACE_MAY_FOLLOW[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class _Heap:
    """An array that grows at its end."""

    def __init__(self, kind: str) -> None:
        self.data, self.size = np.zeros(1 << 16, kind), 0

    def add(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self.data):
            self.data = np.concatenate([self.data, np.zeros(len(self.data) + len(values), self.data.dtype)])
        self.data[self.size : self.size + len(values)] = values
        self.size += len(values)


def _runs(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``begins[i]``, ``begins[i] + 1`` and so on, ``lengths[i]`` of them, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)


class PieceArrays(PieceTable):
    """Token ids of texts as arrays of ``width`` bytes an id; takes the same functions as the table it extends."""

    most_words = 600_000

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], specials: dict[str, bytes], width: int
    ) -> None:
        super().__init__(encode_words, specials)
        self._kind = f"<u{width}"
        self._special_bytes = [special.encode() for special in specials]
        self._clear()

    def _clear(self) -> None:
        #: For each slot: where its piece's bytes begin and how many they are, and the same of its ids.
        self._slots = np.zeros((SLOTS, 4), np.int64)
        self._bytes, self._ids = _Heap("u1"), _Heap(self._kind)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin. A text that holds a special string is one piece."""
        begin = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        begin[spaces[~_SPACE_MAY_FOLLOW[data[spaces + 1]]]] = True
        begin[offsets[1:] - 1] = False  # a space at the end of a text belongs to those before it
        raw = data.tobytes() if self._special_bytes else b""
        for special in self._special_bytes:
            at = raw.find(special)
            while at >= 0:
                row = np.searchsorted(offsets, at, side="right")
                begin[offsets[row - 1] : offsets[row]] = False
                at = raw.find(special, offsets[row])
        begin[offsets] = True
        begin[len(data)] = False
        return np.flatnonzero(begin)

    def _together(self, pieces: list[str]) -> tuple[bytes, np.ndarray]:
        """The ids of pieces that all begin with a space and a word, and how many bytes each piece's ids take."""
        text = "".join(pieces)
        if has_new_letters(text):
            rows = self._encode(pieces)
            return b"".join(rows), np.array(list(map(len, rows)), np.int64)
        words = WORD_PATTERN.findall(text)
        passing = self._learn(set(words))
        ids = list(map(self._words.__getitem__, words))
        for word in passing:
            del self._words[word]
        last = np.searchsorted(np.cumsum(list(map(len, words))), np.cumsum(list(map(len, pieces))))
        return b"".join(ids), np.diff(np.cumsum(list(map(len, ids)))[last], prepend=0)

    def _found(self, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The rows of the table that describe the pieces of a block, after adding those not known."""
        ends = np.append(starts[1:], len(data))
        lengths = ends - starts
        slots = (span_hashes(data, starts, ends) & np.uint64(SLOTS - 1)).astype(np.int64)
        rows = self._slots[slots]
        same = self._bytes.data.take(_runs(rows[:, 0], lengths), mode="clip") == data
        known = (rows[:, 1] == lengths) & np.logical_and.reduceat(same, starts)
        first = np.zeros(len(starts), bool)
        first[np.searchsorted(starts, offsets[offsets < len(data)])] = True
        new = np.concatenate([np.flatnonzero(~known & first), np.flatnonzero(~known & ~first)])
        if not len(new):
            return rows
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        # The first piece of a text may begin with anything or hold a special string, so it is cut alone.
        alone = len(set(pieces[: np.count_nonzero(~known & first)]))
        numbers = {piece: number for number, piece in enumerate(dict.fromkeys(pieces))}
        distinct = [piece.decode() for piece in numbers]
        single = self._encode(distinct[:alone])
        together, sizes = self._together(distinct[alone:]) if len(distinct) > alone else (b"", np.zeros(0, np.int64))
        made = np.zeros((len(numbers), 4), np.int64)
        made[:, 1] = list(map(len, numbers))
        made[:, 3] = np.concatenate([np.array(list(map(len, single)), np.int64), sizes]) // self._ids.data.itemsize
        made[:, 0] = self._bytes.size + np.cumsum(made[:, 1]) - made[:, 1]
        made[:, 2] = self._ids.size + np.cumsum(made[:, 3]) - made[:, 3]
        self._bytes.add(np.frombuffer(b"".join(numbers), np.uint8))
        self._ids.add(np.frombuffer(b"".join(single) + together, self._kind))
        rows[new] = made[list(map(numbers.__getitem__, pieces))]
        short = new[lengths[new] <= LONGEST_PIECE]
        self._slots[slots[short]] = rows[short]
        return rows

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string column. Null is the empty text."""
        for _, data, offsets in text_blocks(texts):
            if not len(data):
                yield from [b""] * (len(offsets) - 1)
                continue
            starts = self._starts(data, offsets)
            rows = self._found(data, starts, offsets)
            ids = self._ids.data[_runs(rows[:, 2], rows[:, 3])]
            ends = np.concatenate([[0], np.cumsum(rows[:, 3])])[np.searchsorted(starts, offsets)]
            if self._bytes.size > MOST_BYTES or self._ids.size > MOST_IDS:
                self._clear()
            yield from (ids[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
