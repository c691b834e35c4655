"""Vectorised text primitives over Arrow columns: bytes, words and hashes.

White space is the bytes 0x20 and 0x09-0x0D. No UTF-8 sequence holds them as
a part, so words can be found on the encoded bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array and the rows' offsets in it (one more
    than there are rows). Nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``max_bytes`` of text each, one row at
    least, so that work arrays stay small however many rows a batch holds."""
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_ODD, _ODD_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of byte values times rising powers. The difference of two, times the
    inverse power of the first one's place, depends on the bytes between only."""
    up, _ = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever the span's position:
    differences of one running polynomial sum, scaled back by the start."""
    sums, (_, down) = running_sums(data), power_tables(len(data) + 1)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per row the number of the first word
    at or after its start (one more entry than rows)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word of one row touches a word of the next
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def count_words(column: pa.Array) -> np.ndarray:
    """Words per row; 0 for null."""
    counts = np.zeros(len(column), np.int64)
    for a, b in row_blocks(column):
        _, _, first = word_spans(*utf8(column.slice(a, b - a)))
        counts[a:b] = np.diff(first)
    return counts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total + words[k:k + n]) * _ODD
        total ^= total >> np.uint64(29)
    return mix(total)
