"""A run-length compressed Burrows-Wheeler transform of many short texts, to find what they share.

The symbols before the sorted suffixes form long runs where texts repeat each other. Within a run, a
suffix and the one sorted before it move through the texts side by side, and what they have in
common shrinks by one byte with each step. So one sampled suffix at each run's begin, with its
neighbour and their common length, stands for the matching statistics of all places up to the next sample.
"""

from __future__ import annotations

import numpy as np

#: Ends a text; no byte of UTF-8.
_END = 0xFF
#: Bytes that are compared at once, and end marks after each text.
_PACK = 8


class RunLengthIndex:
    """Finds the places of some texts from which a long string occurs elsewhere in them too."""

    def __init__(self, texts: list[bytes]) -> None:
        sizes = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer((b"\xff" * _PACK).join([*texts, b"\xff" * _PACK]), np.uint8)
        self.starts = np.cumsum(sizes + _PACK) - sizes - _PACK
        #: The text of each place, and the place of its end mark.
        self.owner = np.repeat(np.arange(len(texts)), sizes + _PACK)
        self.end = (self.starts + sizes)[self.owner]
        self.packed = np.zeros(len(self.owner), np.uint64)
        for k in range(_PACK):
            self.packed |= self.data[k : k + len(self.owner)].astype(np.uint64) << np.uint64(8 * (_PACK - 1 - k))
        order = self._suffix_order()
        before = self.data[order - 1]
        # The end marks of different texts count as different symbols, so each is a run of its own.
        begins = np.ones(len(order), bool)
        begins[1:] = (before[1:] != before[:-1]) | (before[1:] == _END)
        heads = np.flatnonzero(begins)
        self.run_symbols, self.run_lengths = before[heads], np.diff(heads, append=len(order))
        heads = heads[1:]
        samples, neighbours = order[heads], order[heads - 1]
        by_place = np.argsort(samples)
        self.samples, self.neighbours = samples[by_place], neighbours[by_place]
        self.common = self._common(self.samples, self.neighbours)

    def _suffix_order(self) -> np.ndarray:
        """All suffixes in order, by doubling the compared length; equal ones are ordered by their text."""
        places = np.flatnonzero(np.arange(len(self.owner)) <= self.end)
        order = places[np.argsort(self.packed[places], kind="stable")]
        keys, slots, rank = self.packed[order], np.arange(len(order)), np.zeros(len(self.owner), np.int64)
        at, compared = order, _PACK
        while len(slots):
            new = np.ones(len(slots) + 1, bool)
            new[1:-1] = keys[1:] != keys[:-1]
            first = np.flatnonzero(new[:-1])
            rank[at] = slots[np.repeat(first, np.diff(first, append=len(slots)))]
            tied = ~(new[:-1] & new[1:])
            slots, at = slots[tied], at[tied]
            # Tied suffixes either all end within the compared length or all go on.
            after = np.minimum(at + compared, self.end[at])
            keys = rank[at] << 32 | np.where(at + compared <= self.end[at], rank[after], self.owner[at])
            by_key = np.argsort(keys)
            keys, at = keys[by_key], at[by_key]
            order[slots] = at
            compared *= 2
        return order

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes from two places have in common."""
        most = np.minimum(self.end[left] - left, self.end[right] - right)
        common = most.copy()
        rows, done = np.arange(len(left)), 0
        while len(rows):
            rows = rows[most[rows] > done]
            differ = self.packed[left[rows] + done] ^ self.packed[right[rows] + done]
            ended = differ != 0
            # The highest bit that differs tells how many bytes before it agree.
            same = np.zeros(int(ended.sum()), np.int64)
            for k in range(1, _PACK):
                same += differ[ended] < np.uint64(1) << np.uint64(8 * (_PACK - k))
            common[rows[ended]] = np.minimum(done + same, most[rows[ended]])
            rows, done = rows[~ended], done + _PACK
        return common

    def repeated(self, length: int) -> np.ndarray:
        """For each place: whether the ``length`` bytes from it on also begin at another place."""
        reach = np.diff(self.samples, append=len(self.owner))
        long = np.flatnonzero(self.common >= length)
        steps = np.minimum(self.common[long] - length + 1, reach[long])
        change = np.zeros(len(self.owner) + 1, np.int64)
        for begins in (self.samples[long], self.neighbours[long]):
            np.add.at(change, begins, 1)
            np.add.at(change, begins + steps, -1)
        return np.cumsum(change[:-1]) > 0
