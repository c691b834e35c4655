"""Token ids of whole texts at the cost of their distinct words.

A tokenizer that never joins a word with the white space after it gives a text
the ids of its pieces, where a piece is the white space before a word and the
word. Texts repeat most pieces, so each distinct one is encoded once per
worker and looked up from then on."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from reelmart.llm.text import SPACE, row_blocks, span_hashes, utf8

SLOTS = 1 << 22


@lru_cache(maxsize=2)
def load_encoder(path: str) -> "PieceEncoder":
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes Arrow text columns with the tokenizer stored at ``path``.

    Known pieces lie in an open-addressing table of 64-bit hashes, about 80 MB
    when full; it then starts anew. Two of its pieces share a hash with a
    probability of about one in ten million."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = np.uint16 if max(self.tokenizer.get_vocab().values()) < 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        """Drop all known pieces and free their memory."""
        self.known = 0
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entries = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, self.id_type)
        self.ends = np.zeros(1 << 18, np.int32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        open_, slot = np.arange(len(hashes)), (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(open_):
            keys = self.keys[slot]
            hit = keys == hashes[open_]
            found[open_[hit]] = self.entries[slot[hit]]
            on = ~hit & (keys != 0)
            open_, slot = open_[on], (slot[on] + 1) & (SLOTS - 1)
        return found

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode pieces that the table lacks and add them."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces],
                                                                   add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first, base = self.known, int(self.ends[self.known])
        ends = base + np.cumsum(lengths)
        while len(self.ends) < first + len(pieces) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[first + 1:first + 1 + len(pieces)] = ends
        self.ids[base:ends[-1]] = np.fromiter(chain.from_iterable(encoded), self.id_type, int(ends[-1] - base))
        self.known += len(pieces)
        open_, slot = np.arange(len(hashes)), (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(open_):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[open_[free]]  # of several for one slot, the last stays
            own = free & (self.keys[slot] == hashes[open_])
            self.entries[slot[own]] = first + open_[own]
            open_, slot = open_[~own], (slot[~own] + 1) & (SLOTS - 1)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array and the rows' offsets in it."""
        parts, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for a, b in row_blocks(column):
            ids, counts = self._encode_block(*utf8(column.slice(a, b - a)))
            parts.append(ids)
            lengths.append(counts)
        return np.concatenate(parts), np.cumsum(np.concatenate(lengths))

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        edge = np.append(_piece_edges(data), True)
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        hashes = np.maximum(span_hashes(data, cuts[:-1], cuts[1:]), np.uint64(1))
        entry = self._find(hashes)
        if len(fresh := np.flatnonzero(entry < 0)):
            fresh_hashes, at = np.unique(hashes[fresh], return_index=True)
            if self.known + len(at) > SLOTS // 2:
                self.forget()
                fresh_hashes, at = np.unique(hashes, return_index=True)
                fresh = np.arange(len(hashes))
            text = data.tobytes()
            self._learn(fresh_hashes, [text[cuts[i]:cuts[i + 1]] for i in fresh[at].tolist()])
            entry[fresh] = self._find(hashes[fresh])
        first, counts = self.ends[entry], self.ends[entry + 1] - self.ends[entry]
        done = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        ids = self.ids[np.repeat(first - done[:-1], counts) + np.arange(done[-1])].astype(np.uint32)
        return ids, np.diff(done[np.searchsorted(cuts, offsets)])


def _piece_edges(data: np.ndarray) -> np.ndarray:
    """Marks ASCII white space that follows a character which surely is
    no white space. Characters of three bytes that begin with E1-E3, and U+0085
    and U+00A0, may be white space, so no cut follows them."""
    before = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    blank = SPACE[one] | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0)))
    blank |= (three >= 0xE1) & (three <= 0xE3)
    return SPACE[data] & ~blank
