"""Packing documents into training sequences without reordering them."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import row_blocks
from reelmart.llm.tables import read_table
from reelmart.llm.tokens import load_encoder

# What a cut costs, counted in tokens of padding: none after a document.
SENTENCE_CUT, PLAIN_CUT = 8, 32
# Longer stretches without a sentence end get plain places to cut, this far apart.
STRETCH = 64
BUFFER_IDS = 1 << 19

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=2)
def sentence_enders(tokenizer: str) -> np.ndarray:
    """For each id, whether its token ends in a full stop, question or
    exclamation mark or a line feed (which byte-level vocabularies write Ċ)."""
    vocabulary = load_encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token[-1:] in (".", "?", "!", "Ċ")]] = True
    return ends


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, enders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions where a sequence may end, from 0 on, and the cost
    of a cut at each."""
    known = ids < len(enders)
    places = np.union1d(np.flatnonzero(known & enders[np.where(known, ids, 0)]) + 1, np.append(doc_ends, 0))
    cost = np.full(len(ids) + 1, PLAIN_CUT, np.int64)
    cost[places] = SENTENCE_CUT
    cost[doc_ends] = cost[0] = 0
    gaps = np.diff(places)
    extra = (gaps - 1) // STRETCH
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    places = np.union1d(places, np.repeat(places[:-1], extra) + nth * STRETCH)
    return places, cost[places]


def best_cuts(places: np.ndarray, cost: np.ndarray, size: int) -> list[int]:
    """Cuts from the first place to one in the last ``size`` positions that
    leave no sequence above ``size`` and make padding plus cut costs least.

    Ending a sequence at p after a cut at q adds size - (p - q) + cost(p), so
    the best q is the one with the least total + q among those in reach; a
    queue with rising values keeps it in front."""
    places, cost = places.tolist(), cost.tolist()
    total, back = [0] * len(places), [0] * len(places)
    queue = deque([(places[0], 0, places[0])])  # total + place, index, place
    for i in range(1, len(places)):
        p = places[i]
        while queue[0][2] < p - size:
            queue.popleft()
        value, back[i], _ = queue[0]
        total[i] = value = value + size - p + cost[i]
        value += p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i, p))
    last = [i for i in range(len(places) - 1, -1, -1)[:size + 1] if places[i] >= places[-1] - size // 2]
    i = min(last, key=lambda k: total[k] + places[-1] - places[k])
    cuts = [places[i]]
    while i:
        i = back[i]
        cuts.append(places[i])
    return cuts[::-1]


def _powers_of_two(start: int, end: int) -> list[int]:
    """Cuts that split a rest into lengths that are powers of two."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Cut the stream of all documents, each closed by ``end_id``, into
    sequences of at most ``size`` ids, keeping the rows' order.

    Returns one row per piece of a document in a sequence: ``doc_id``, ``start``
    and ``length`` in the document, ``ids_crc32``, the document's
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there. Dynamic
    programming places the cuts after documents or sentences where it can. Each
    task packs its own rows, without a shuffle, and looks ahead half a million
    ids. What is left at its end, less than a sequence, becomes sequences whose
    lengths are powers of two and which need no padding. A null text is empty;
    repeated rows are packed again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, enders = load_encoder(tokenizer), sentence_enders(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        ids, doc_ids = np.zeros(0, np.uint32), []
        starts, totals, lengths = (np.zeros(0, np.int64) for _ in range(3))  # per document in the buffer

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal ids, doc_ids, starts, totals, lengths, sequence
            ends = np.cumsum(lengths)
            cuts = best_cuts(*cut_places(ids, ends, enders), size)
            if last:
                cuts += _powers_of_two(cuts[-1], len(ids))
            done = cuts[-1]
            edges = np.union1d(cuts, ends[ends < done])
            a, b = edges[:-1], edges[1:]
            doc, nth = np.searchsorted(ends, a, side="right"), np.searchsorted(cuts, a, side="right") - 1
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * x:4 * y]) for x, y in zip(a.tolist(), b.tolist())]
            pieces = pa.RecordBatch.from_arrays(
                [pa.array([doc_ids[k] for k in doc.tolist()], pa.int64()),
                 pa.array(starts[doc] + a - (ends - lengths)[doc]), pa.array(b - a), pa.array(crc, pa.int64()),
                 pa.array(totals[doc]), pa.array(sequence + nth), pa.array(a - np.asarray(cuts)[nth])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1
            rest = int(np.searchsorted(ends, done, side="right"))
            ids, doc_ids, ends = ids[done:], doc_ids[rest:], ends[rest:]
            starts, totals = starts[rest:].copy(), totals[rest:]
            left = np.diff(ends, prepend=done)
            if len(left):
                starts[0] = totals[0] - left[0]
            lengths = left
            return pieces

        for batch in batches:
            for a, b in row_blocks(batch["text"]):
                new, ends = encoder.encode(batch["text"].slice(a, b - a))
                ids = np.concatenate([ids, np.insert(new, ends[1:], end_id)])
                doc_ids += batch["doc_id"].slice(a, b - a).to_pylist()
                own = np.diff(ends) + 1
                starts = np.concatenate([starts, np.zeros(b - a, np.int64)])
                totals, lengths = np.concatenate([totals, own]), np.concatenate([lengths, own])
                if len(ids) >= BUFFER_IDS:
                    yield emit(last=False)
        if len(ids):
            yield emit(last=True)
        encoder.forget()  # the worker goes on to other work

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2,048 ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
