"""A cuckoo filter: approximate membership that supports deletion."""

from __future__ import annotations

import numpy as np

from reelmart.llm.text import mix

SLOTS = 4
MAX_ROUNDS = 1000


class CuckooFilter:
    """Holds a 16-bit fingerprint of each key in one of two buckets. A key that
    was added is always found; another one is found by mistake about once in
    10,000 times. Keys are 64-bit hashes, each added once; two that look the same
    here take a slot each."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> "CuckooFilter":
        """An empty filter with room for ``keys``, at most half full then."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) * 2 / SLOTS))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def room(self) -> int:
        """Keys that still fit before the filter is nine tenths full."""
        return int(0.9 * self.table.size) - int(np.count_nonzero(self.table))

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._place(keys)
        return ((self.table[buckets] == marks[:, None]) |
                (self.table[self._other(marks, buckets)] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Add keys in rounds: in each, those that find a free slot settle, and
        one key per full bucket takes the place of an older one. Those without a
        place go on to their other bucket."""
        marks, buckets = self._place(keys)
        for turn in range(MAX_ROUNDS):
            order = np.argsort(buckets, kind="stable")
            marks, buckets = marks[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            taken = self.table[buckets] != 0
            settles = rank < SLOTS - taken.sum(axis=1)
            slot = np.argsort(taken, axis=1, kind="stable")[settles, rank[settles]]
            self.table[buckets[settles], slot] = marks[settles]
            marks, buckets = marks[~settles], buckets[~settles]
            if not len(marks):
                return
            first = np.zeros(len(marks), bool)
            first[np.unique(buckets, return_index=True)[1]] = True
            at, slot = buckets[first], turn % SLOTS
            self.table[at, slot], marks[first] = marks[first], self.table[at, slot].copy()
            buckets = self._other(marks, buckets)
        raise OverflowError("the filter is too full")

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        marks, buckets = self._place(keys)
        for mark, one, other in zip(marks, buckets, self._other(marks, buckets)):
            row = self.table[one] if (self.table[one] == mark).any() else self.table[other]
            row[np.flatnonzero(row == mark)[0]] = 0
