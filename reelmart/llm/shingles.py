"""Sets of word n-grams ("shingles") of texts, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmart.llm.text import LOWER, row_blocks, span_hashes, utf8, window_hashes, word_spans

WORDS = 5


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, with A-Z lower-cased. A text
    with fewer words is one shingle; without a word it has none."""
    for a, b in row_blocks(column):
        data, offsets = utf8(column.slice(a, b - a))
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        windows = window_hashes(hashes, words)
        for x, y in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(windows[x:y - words + 1] if y - x >= words else window_hashes(hashes[x:y], max(1, y - x)))
