"""Token files: ids of a corpus in word-aligned Simple-8b code.

A file is a run of segments, each ended by a line feed. A segment holds, all
little-endian: eight 32-bit numbers (mark, partition, ids before the segment in
its partition as low and high half, documents, ids, code words, blocks), the
documents' ids as 64-bit numbers with a byte each that is 1 for a null, their
lengths as 32-bit numbers, the first code word of each block of 1,024 ids as
32-bit numbers, and the code words.

A code word is 64 bits: a selector in the top four says how many ids share the
other 60 and how wide each is. An id too wide to share a word escapes into one
of its own. Blocks start at a word of their own, so all of them are coded and
decoded side by side."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.staging import new_folder, stage
from reelmart.llm.tables import read_table
from reelmart.llm.tokens import load_encoder

MARK = 0x54423853
BLOCK = 1024
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 8
# Ids in a word, and bits for each, by selector; the last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

DIGESTS = "doc_id long, partition int, before long, n_tokens long, ids_crc32 long"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code words of ``ids`` and each block's first word."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    padded = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    bits = np.zeros(padded.shape, np.uint8)
    for w in range(32):
        bits += padded >= np.uint64(1 << w)
    # The widest of the next k ids, for each k in turn, gives the densest selector.
    choice = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    widest = bits[:, :BLOCK].copy()
    for k in range(1, COUNTS[0] + 1):
        if k > 1:
            np.maximum(widest, bits[:, k - 1:k - 1 + BLOCK], out=widest)
        if len(at := np.flatnonzero(COUNTS == k)):
            choice[widest <= WIDTHS[at[0]]] = at[0]
    length = np.full(blocks, BLOCK)
    length[-1] = len(ids) - (blocks - 1) * BLOCK
    rows, at, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(rows):
        selector = choice[rows, at]
        steps.append((rows, at, selector))
        at = at + COUNTS[selector]
        on = at < length[rows]
        rows, at = rows[on], at[on]
    order = np.argsort(np.concatenate([r for r, _, _ in steps]), kind="stable")
    rows, at, selector = (np.concatenate(x)[order] for x in zip(*steps))
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        if len(mine := np.flatnonzero(selector == s)):
            for k in range(count):
                words[mine] |= padded[rows[mine], at[mine] + k] << np.uint64(k * width)
    return words, np.searchsorted(rows, np.arange(blocks)).astype(np.uint32)


def unpack_ids(words: np.ndarray, first_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids behind code words; the inverse of ``pack_ids``."""
    ids = np.zeros(n, np.uint32)
    selector = (words >> np.uint64(60)).astype(np.int64)
    done = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    block = np.repeat(np.arange(len(first_words)), np.diff(np.append(first_words, len(words)).astype(np.int64)))
    at = done[:-1] - done[first_words[block]] + block * BLOCK
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(selector == s)
        for k in range(count if len(mine) else 0):
            to = at[mine] + k
            real = to < np.minimum((block[mine] + 1) * BLOCK, n)  # the rest fills up a block's last word
            value = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
            ids[to[real]] = value[real]
    return ids


def _segment(partition: int, before: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    words, first_words = pack_ids(ids)
    head = np.array([MARK, partition, before & 0xFFFFFFFF, before >> 32, len(lengths), len(ids), len(words),
                     len(first_words)], "<u4")
    return b"".join(x.tobytes() for x in (
        head, np.asarray(doc_ids.fill_null(0), "<i8"), np.asarray(doc_ids.is_null(), np.uint8),
        lengths.astype("<u4"), first_words.astype("<u4"), words.astype("<u8")))


def read_segments(content: bytes) -> Iterator[tuple[int, int, list, np.ndarray, np.ndarray]]:
    """Partition, ids before it there, document ids, lengths and ids of every
    segment of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(content, kind, n, at)
        at += values.nbytes
        return values

    while at < len(content):
        mark, partition, low, high, docs, n, words, blocks = take("<u4", 8).tolist()
        if mark != MARK:
            raise ValueError("not a token file")
        doc_ids, null = take("<i8", docs).tolist(), take("u1", docs)
        doc_ids = [None if gone else d for d, gone in zip(doc_ids, null)] if null.any() else doc_ids
        lengths, first_words = take("<u4", docs).astype(np.int64), take("<u4", blocks)
        yield partition, low | high << 32, doc_ids, lengths, unpack_ids(take("<u8", words), first_words, n)
        at += 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, to token files
    in a new folder ``path``, in ascending ``doc_id`` order (null first, rows
    of one id by a hash of the text). A null text is empty. Range partitions follow each
    other, so no task sees more than its share."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, before = load_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, ends = encoder.encode(batch["text"])
            lengths = np.diff(ends) + 1
            ids = np.insert(ids, ends[1:], end_id)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            a = 0
            while a < len(lengths):
                b = max(a + 1, int(np.searchsorted(ends, ends[a] + SEGMENT_IDS, side="right")) - 1)
                segment = _segment(partition, before, batch["doc_id"].slice(a, b - a), lengths[a:b], ids[ends[a]:ends[b]])
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])
                before += int(ends[b] - ends[a])
                a = b

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # The text writer puts a value's bytes into the file as they are.
    (rows.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode the token files in ``path``: per document ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids
    as 32-bit little-endian numbers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for partition, before, doc_ids, lengths, ids in read_segments(content.as_py()):
                    ends, n = np.concatenate([[0], np.cumsum(lengths)]), len(doc_ids)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(np.full(n, partition, np.int32)),
                         pa.array(before + ends[:-1]), pa.array(lengths), pa.array(crc, pa.int64())],
                        ["doc_id", "partition", "before", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    found = stage(files.mapInArrow(digest, DIGESTS), "token-digests")
    # One row for each partition that wrote files.
    sizes = found.groupBy("partition").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("partition", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return (found.join(F.broadcast(sizes), "partition")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table to token files and read it back."""
    path = new_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_digests(spark, path)
