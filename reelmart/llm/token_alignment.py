"""Aligning the tokens of two tokenizers, and how firmly tokens belong together.

Both encode the same bytes, so places where a token ends in both cut a text into
groups that say the same. Neither joins a word with the space after it: groups
never reach over such a place, and each distinct piece between two of them is
encoded and aligned once per worker.

Links of a token pair are counted over all documents. Documents travel in
blocks, and a block sends each of its pairs once, however often they occur."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.bpe import byte_letters
from reelmart.llm.staging import stage
from reelmart.llm.tables import read_table
from reelmart.llm.text import row_blocks, span_hashes, utf8
from reelmart.llm.tokens import _piece_edges

KNOWN_PIECES = 1 << 19
BLOCK_BYTES = 4 << 20
SPACE_MARK = "▁"

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
LINKED = f"{ALIGNED}, block long, links array<int>, times array<int>, pairs array<long>, documents array<int>"


def align(ids_a: list[int], sizes_a: Iterable[int], ids_b: list[int], sizes_b: Iterable[int]) -> list[tuple[list[int], list[int]]]:
    """Groups of the ids of two encodings of the same bytes, cut wherever tokens
    of both end."""
    ends_a = dict(zip(accumulate(sizes_a), range(1, len(ids_a) + 1)))
    ends_b = dict(zip(accumulate(sizes_b), range(1, len(ids_b) + 1)))
    groups, a, b = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        next_a, next_b = ends_a[end], ends_b[end]
        groups.append((ids_a[a:next_a], ids_b[b:next_b]))
        a, b = next_a, next_b
    return groups


def overlaps(group: tuple[list[int], list[int]], sizes_a: list[int], sizes_b: list[int]) -> list[tuple[int, int]]:
    """The pairs of ids in a group whose bytes overlap."""
    ids_a, ids_b = group
    if len(ids_a) == 1 or len(ids_b) == 1:
        return [(x, y) for x in ids_a for y in ids_b]
    links, a, b, end_a, end_b = [], 0, 0, sizes_a[ids_a[0]], sizes_b[ids_b[0]]
    while True:
        links.append((ids_a[a], ids_b[b]))
        if end_a == end_b:
            return links  # the only common end of a group is its last
        if end_a < end_b:
            a += 1
            end_a += sizes_a[ids_a[a]]
        else:
            b += 1
            end_b += sizes_b[ids_b[b]]


class PieceAligner:
    """Alignments of pieces of text that begin with a space, kept until there are
    too many."""

    def __init__(self, byte_level: str, sentence_piece: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=sentence_piece)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        vocabulary = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes_a[number] = bytes(byte[letter] for letter in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                        for i, name in enumerate(names)]
        self.sizes_a, self.sizes_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.names = list(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))
        self.lone_space = self.b.piece_to_id(SPACE_MARK)
        self.forget()

    def forget(self) -> None:
        """Drop all known pieces."""
        self.numbers: dict[int, int] = {}
        self.texts: list[str] = []
        self.counts = np.zeros((1 << 10, 5), np.int64)  # tokens, groups, links, whether both encodings give the bytes
        self.ends = np.zeros((1 << 10) + 1, np.int64)
        self.pairs = np.zeros(1 << 12, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        texts = [piece.decode() for piece in pieces]
        encoded_a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        encoded_b = self.b.encode([text[1:] for text in texts], num_threads=1)  # it adds the space itself
        counts, pairs, ends, names = [], [], [], self.names
        bytes_a, bytes_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        size_a, size_b = self.sizes_a.__getitem__, self.sizes_b.__getitem__
        for piece, a, b in zip(pieces, encoded_a, encoded_b):
            a, b, before = a.ids, b or [self.lone_space], len(pairs)
            if b"".join(map(bytes_a, a)) != piece or b"".join(map(bytes_b, b)) != piece:
                counts.append((0, 0, 0, 0, 0))
                self.texts.append("")
            else:
                groups, text = align(a, map(size_a, a), b, map(size_b, b)), []
                for group in groups:
                    x, y = group
                    if len(x) == len(y) == 1:
                        pairs.append(x[0] << 32 | y[0])
                        text.append(f"{names[x[0]]}|{names[y[0]]}")
                    else:
                        pairs += [i << 32 | j for i, j in overlaps(group, self.sizes_a, self.sizes_b)]
                        text.append(f"{','.join([names[i] for i in x])}|{','.join([names[i] for i in y])}")
                counts.append((len(a), len(b), len(groups), len(pairs) - before, 1))
                self.texts.append(";".join(text))
            ends.append(len(pairs))
        first, base = len(self.texts) - len(pieces), int(self.ends[len(self.texts) - len(pieces)])
        while len(self.counts) < len(self.texts):
            self.counts, self.ends = np.concatenate([self.counts] * 2), np.concatenate([self.ends, self.ends])
        while len(self.pairs) < base + len(pairs):
            self.pairs = np.concatenate([self.pairs] * 2)
        self.counts[first:len(self.texts)] = counts
        self.ends[first + 1:len(self.texts) + 1] = base + np.array(ends)
        self.pairs[base:base + len(pairs)] = pairs

    def number(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The number of each piece between ``cuts``."""
        hashes = span_hashes(data, cuts[:-1], cuts[1:])
        if len(self.numbers) > KNOWN_PIECES:
            self.forget()
        found = np.fromiter(map(self.numbers.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        if len(fresh := np.flatnonzero(found < 0)):
            new, at, back = np.unique(hashes[fresh], return_index=True, return_inverse=True)
            raw, places, first = data.tobytes(), fresh[at], len(self.texts)
            self._learn([raw[a:b] for a, b in zip(cuts[places].tolist(), cuts[places + 1].tolist())])
            self.numbers.update(zip(new.tolist(), range(first, first + len(new))))
            found[fresh] = first + back
        return found


@lru_cache(maxsize=1)
def _aligner(byte_level: str, sentence_piece: str) -> PieceAligner:
    return PieceAligner(byte_level, sentence_piece)


class _Block:
    """Documents whose links share one list of pairs."""

    def __init__(self) -> None:
        self.size, self.rows, self.pairs, self.lengths = 0, [], [], []

    def batch(self, number: int) -> pa.RecordBatch:
        """One row for each document, and a last one with the block's pairs and
        how many of its documents hold each."""
        pairs, links = np.unique(np.concatenate(self.pairs), return_inverse=True)
        rows = np.repeat(np.arange(len(self.rows)), self.lengths)
        own, times = np.unique(rows * max(1, len(pairs)) + links, return_counts=True)
        row, link = np.divmod(own, max(1, len(pairs)))
        ends = np.append(np.searchsorted(row, np.arange(len(self.rows) + 1)), len(link)).astype(np.int32)
        columns = [pa.array([*column, None], kind) for column, kind in
                   zip(zip(*self.rows), [pa.int64()] * 5 + [pa.string()])]

        def last(values: np.ndarray, kind: pa.DataType) -> pa.Array:
            nulls = pa.nulls(len(self.rows), pa.list_(kind))
            return pa.concat_arrays([nulls, pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))])

        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.full(len(self.rows) + 1, number)),
             *(pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (link, times)),
             last(pairs, pa.int64()), last(np.bincount(link, minlength=len(pairs)), pa.int32())],
            [field.split()[0] for field in LINKED.split(", ")])


def _aligned_blocks(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, block = _aligner(byte_level, sentence_piece), TaskContext.get().partitionId() << 33, _Block()
        for batch in batches:
            for a, b in row_blocks(batch["text"]):
                raw, offsets = utf8(batch["text"].slice(a, b - a))
                # Every text gets the space that the second tokenizer puts before it.
                full = np.flatnonzero(np.diff(offsets))
                data = np.insert(raw, offsets[full], 0x20)
                offsets = offsets + np.searchsorted(full, np.arange(len(offsets)))
                edge = np.append(_piece_edges(data) & (data == 0x20), True) if len(data) else np.ones(1, bool)
                edge[offsets] = True
                cuts = np.flatnonzero(edge)
                pieces = aligner.number(data, cuts)
                first = np.searchsorted(cuts, offsets)
                for doc_id, x, y in zip(batch["doc_id"].slice(a, b - a).to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    own = pieces[x:y]
                    counts = aligner.counts[own].sum(axis=0)
                    if counts[4] < y - x:  # some bytes got lost
                        own, counts = own[:0], np.zeros(5, np.int64)
                    start, n = aligner.ends[own], aligner.counts[own, 3]
                    done = np.cumsum(n) - n
                    block.pairs.append(aligner.pairs[np.repeat(start - done, n) + np.arange(counts[3])])
                    block.lengths.append(counts[3])
                    block.rows.append((doc_id, *counts[:4].tolist(), ";".join([aligner.texts[i] for i in own.tolist()])))
                block.size += len(data)
                if block.size >= BLOCK_BYTES:
                    yield block.batch(number)
                    number, block = number + 1, _Block()
        if block.rows:
            yield block.batch(number)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LINKED)


def align_texts(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, the tokens that both tokenizers give
    for a space and ``text``, ``n_a`` and ``n_b``, and their ``groups``:
    ``a1,a2|b1;a3|b2,b3`` in ids, ``n_groups`` of them with ``n_links`` pairs of
    overlapping tokens. A text that is null, empty, or whose tokens give other
    bytes in either tokenizer has no tokens."""
    return _aligned_blocks(docs, byte_level, sentence_piece).where("pairs is null").select(
        *[field.split()[0] for field in ALIGNED.split(", ")])


def score_links(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """The result of ``align_texts`` with the SHA-256 of ``groups`` (empty without
    tokens) as ``groups_sha256`` and two measures of the links. A pair counts the
    documents that hold it linked: ``count_sum`` adds this up over a document's
    links, and ``n_best`` of them have the highest count of their first id."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).when(F.col("n_a") == 0, F.lit(""))
    blocks = stage(_aligned_blocks(docs, byte_level, sentence_piece)
                   .withColumn("groups_sha256", digest).drop("groups"), "aligned")
    held = (blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "held"))
            .select("block", "at", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents")))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("count"))
    first = F.shiftright("pair", 32)
    # One row for each id of the first vocabulary.
    highest = totals.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    totals = (totals.withColumn("first", first).join(highest, "first")
              .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    scores = held.select("block", "at", "pair").join(totals, "pair").select(
        F.col("block").alias("in_block"), "at", "count", "best")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rows = blocks.where("pairs is null").select("block", *names, "links", "times")

    def measure(rows: pa.Table, scores: pa.Table) -> pa.Table:
        counts, best = np.zeros(len(scores), np.int64), np.zeros(len(scores), np.int64)
        at = scores["at"].to_numpy()
        counts[at], best[at] = scores["count"].to_numpy(), scores["best"].to_numpy()
        links, times = rows["links"].combine_chunks(), rows["times"].combine_chunks()
        lengths = links.value_lengths().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        link, n = links.flatten().to_numpy(), times.flatten().to_numpy()

        def total(values: np.ndarray) -> pa.Array:
            sums = np.concatenate([[0], np.cumsum(values[link] * n)])
            return pa.array(sums[ends[1:]] - sums[ends[:-1]])

        return pa.table({**{name: rows[name] for name in names}, "n_best": total(best), "count_sum": total(counts)})

    return rows.groupBy("block").cogroup(scores.groupBy("in_block")).applyInArrow(
        measure, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def score_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both tokenizers over the whole ``documents`` table and score the links."""
    folder = os.environ["TOKENIZER_DIR"]
    return score_links(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
