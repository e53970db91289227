"""Token ids of text pieces, worked out once for each distinct piece.

Pieces are spans of UTF-8 bytes, known by their 64-bit hash.  A worker keeps the
ids of the pieces it has met, so that repeated words cost an array look-up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from .text_arrays import span_hashes

#: Pieces that a worker remembers before it starts afresh, to bound its memory.
MAX_PIECES = 1_500_000


class HashNumbers:
    """Numbers distinct non-zero 64-bit keys in the order in which they are added."""

    def __init__(self, bits: int = 12) -> None:
        self.count = 0
        self._resize(bits)

    def _resize(self, bits: int) -> None:
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones."""
        found = np.full(len(keys), -1, np.int64)
        left, slot = np.arange(len(keys)), (keys >> self.shift).astype(np.int64)
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            found[left[hit]] = self.numbers[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + 1) & self.mask
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number ``keys``, which are distinct and unknown."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.count += len(keys)
        if 2 * self.count > len(self.keys):
            used = self.keys != 0
            old, old_numbers = self.keys[used], self.numbers[used]
            self._resize(int(2 * self.count).bit_length())
            self._place(old, old_numbers)
        self._place(keys, numbers)

    def _place(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        slot = (keys >> self.shift).astype(np.int64)
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]  # of keys that want one slot the last stays
            won = self.keys[slot] == keys
            self.numbers[slot[won]] = numbers[won]
            keys, numbers, slot = keys[~won], numbers[~won], (slot[~won] + 1) & self.mask


def spread(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes begin, begin + 1, ... of ``sizes`` entries each, one after the other."""
    stops = np.cumsum(sizes)
    total = int(stops[-1]) if len(stops) else 0
    return np.arange(total) + np.repeat(begin - (stops - sizes), sizes)


class PieceIds:
    """Remembers what ``learn(data, starts, ends)`` gives for new spans: the 16-bit
    ids of all spans in a row, and how many each span has."""

    def __init__(self, learn: Callable) -> None:
        self.learn = learn
        self.forget()

    def forget(self) -> None:
        self.known = HashNumbers()
        self.ids, self.ends = np.zeros(1 << 16, np.uint16), np.zeros(1 << 12, np.int64)

    def _append(self, ids: np.ndarray, sizes: np.ndarray, count: int) -> None:
        used = int(self.ends[count])
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + len(sizes) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used: used + len(ids)] = ids
        self.ends[count + 1: count + 1 + len(sizes)] = used + np.cumsum(sizes)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               kind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans in a row, and the number of ids of each span.

        Spans of equal bytes but different ``kind`` are told apart, and ``learn``
        then gets the kinds of the new spans as a fourth argument.
        """
        if self.known.count > MAX_PIECES:
            self.forget()
        keys = span_hashes(data, starts, ends)
        if kind is not None:
            keys = keys ^ kind.astype(np.uint64) << np.uint64(17)
        keys |= np.uint64(1)
        numbers = self.known.find(keys)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            fresh, first = np.unique(keys[new], return_index=True)
            at, count = new[first], self.known.count
            spans = (starts[at], ends[at]) + (() if kind is None else (kind[at],))
            self._append(*self.learn(data, *spans), count)
            self.known.add(fresh)
            numbers[new] = self.known.find(keys[new])
        begin = self.ends[numbers]
        sizes = self.ends[numbers + 1] - begin
        return self.ids[spread(begin, sizes)], sizes
