"""Dropping lines that many documents repeat, over a collection that grows and
shrinks.

An index holds a reference for every long line of every document and, for each
distinct line, the number of documents that hold it. Cuckoo filters, one for
each shard of lines, say which lines of new documents the index can't know yet:
those are added without a look at the stored counts. A filter holds every line
that has a count, once, also one that it took for known by mistake. Removing
documents takes their references away again, so the index is then as if it never
held them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelmart.llm.cuckoo import SLOTS, CuckooFilter
from reelmart.llm.staging import stage
from reelmart.llm.tables import keeps_columns, read_table

BLANK = " \t\n\r\x0b\x0c"
KEY = ["high", "low"]
LINES_PER_SHARD = 100_000
LEAST_SHARDS, LEAST_LINES = 64, 1000

COUNTS = ["shard", *KEY, "n_docs", "last_doc"]


@dataclass
class LineIndex:
    """``references``: high, low, doc_id. ``counts``: shard, high, low, n_docs,
    last_doc (the largest id). ``filters``: shard, filter. ``high`` and ``low``
    are the halves of a line's 128-bit hash."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: str, min_chars: int) -> bytes | None:
    """The hash of a line without outer white space and with A-Z lower-cased,
    or None if fewer than ``min_chars`` characters are left."""
    line = line.strip(BLANK)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each document and long line it holds, however often."""
    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch["text"]):
                found = {line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                rows += [row] * len(found)
                keys += found
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["doc_id"].take(pa.array(rows, pa.int64()))],
                [*KEY, "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(refer, "high long, low long, doc_id long")
    return rows.distinct()


def _hashes(lines: pa.Table) -> np.ndarray:
    return lines["low"].to_numpy().view(np.uint64)


def _filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(stored["filter"][0].as_py(), np.uint16).reshape(-1, SLOTS).copy())


def _filter_row(key: tuple, table: CuckooFilter) -> pa.Table:
    return pa.table({"shard": [key[0].as_py()], "filter": pa.array([table.table.tobytes()], pa.binary())})


def _count(references: DataFrame, shards: int) -> DataFrame:
    return (references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
            .withColumn("shard", F.pmod("high", F.lit(shards))))


def _pass_filters(counts: DataFrame, filters: DataFrame) -> DataFrame:
    """Mark the lines that a filter may know. A shard's lines are distinct, so
    its size doesn't depend on how often one is repeated."""
    def probe(lines: pa.Table, stored: pa.Table) -> pa.Table:
        known = _filter(stored).contains(_hashes(lines)) if len(stored) else np.zeros(len(lines), bool)
        return lines.append_column("known", pa.array(known))

    return counts.select(COUNTS).groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
        probe, "shard long, high long, low long, n_docs long, last_doc long, known boolean")


def _add_to_filters(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Add lines to the filters of their shards; a shard without one gets a new
    one with room for more."""
    def add(key: tuple, lines: pa.Table, stored: pa.Table) -> pa.Table:
        table = _filter(stored) if len(stored) else CuckooFilter.sized(4 * max(len(lines), LEAST_LINES))
        table.add(_hashes(lines))
        return _filter_row(key, table)

    return stage(lines.select("shard", "low").groupBy("shard").cogroup(filters.groupBy("shard"))
                 .applyInArrow(add, "shard long, filter binary"), "line-filters")


@F.arrow_udf(LongType())
def _room(filters: pa.Array) -> pa.Array:
    tables = (CuckooFilter(np.frombuffer(f.as_buffer(), np.uint16).reshape(-1, SLOTS)) for f in filters)
    return pa.array([t.room() for t in tables], pa.int64())


def insert_documents(index: LineIndex | None, docs: DataFrame, min_chars: int = 40) -> LineIndex:
    """Add documents (``doc_id``, ``text``) that the index doesn't hold yet; an
    index of None is empty. Rows repeated under one id are one document, and so
    are all without an id. Filters and the number of shards grow with the index."""
    references = stage(line_references(docs, min_chars), "line-references")
    every = references if index is None else index.references.union(references)
    needed = max(LEAST_SHARDS, -(-every.count() // LINES_PER_SHARD))
    if index is None:
        counts = stage(_count(references, needed).select(COUNTS), "line-counts")
        filters = docs.sparkSession.createDataFrame([], "shard long, filter binary")
        return LineIndex(every, counts, _add_to_filters(counts, filters), needed)

    passed = stage(_pass_filters(_count(references, index.shards), index.filters), "passed-lines")
    known = passed.where("known").select(COUNTS)
    seen = index.counts.join(known.select(*KEY), KEY, "left_semi").select(COUNTS)
    # A line that only seemed to be known has no stored count, so it is new too.
    merged = known.union(seen).groupBy("shard", *KEY).agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"), (F.count(F.lit(1)) == 1).alias("new"))
    rest = index.counts.join(known.select(*KEY), KEY, "left_anti").select(*COUNTS, F.lit(False).alias("new"))
    counts = passed.where("not known").select(*COUNTS, F.lit(True).alias("new")).union(merged).union(rest)
    shards = index.shards if needed <= index.shards else max(needed, 2 * index.shards)
    counts = stage(counts.withColumn("shard", F.pmod("high", F.lit(shards))), "line-counts")
    if shards > index.shards:
        return LineIndex(every, counts.select(COUNTS), _add_to_filters(counts, index.filters.limit(0)), shards)
    # A filter without room for its new lines is built again from all lines of its shard.
    new = counts.where("new")
    full = (new.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
            .join(index.filters.select("shard", _room("filter").alias("room")), "shard").where("n > room").select("shard"))
    lines = new.union(counts.where("not new").join(full, "shard", "left_semi").select(new.columns))
    filters = _add_to_filters(lines, index.filters.join(full, "shard", "left_anti"))
    return LineIndex(every, counts.select(COUNTS), filters, shards)


def index_documents(docs: DataFrame) -> LineIndex:
    """An index of all ``docs``, inserted in two batches by the sign of a hash of
    their ids, so that each batch fits half the memory and disk: the filters of
    the first say which lines of the second need the stored counts."""
    draw = F.xxhash64("doc_id")
    return insert_documents(insert_documents(None, docs.where(draw < 0)), docs.where(draw >= 0))


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Take the documents with these ids (column ``doc_id``) out of the index."""
    ids = doc_ids.select("doc_id").distinct()
    left = stage(index.references.join(ids, "doc_id", "left_anti").select(*KEY, "doc_id"), "line-references")
    changed = index.references.join(ids, "doc_id", "left_semi").select(*KEY).distinct()
    recounted = _count(left.join(changed, KEY, "left_semi"), index.shards).select(COUNTS)
    counts = stage(index.counts.join(changed, KEY, "left_anti").select(COUNTS).union(recounted), "line-counts")
    gone = index.counts.join(changed, KEY, "left_semi").join(recounted, KEY, "left_anti").select("shard", *KEY)

    def forget(key: tuple, lines: pa.Table, stored: pa.Table) -> pa.Table:
        table = _filter(stored)
        table.remove(_hashes(lines))
        return _filter_row(key, table)

    filters = stage(gone.groupBy("shard").cogroup(index.filters.groupBy("shard"))
                    .applyInArrow(forget, "shard long, filter binary"), "line-filters")
    return LineIndex(left, counts, filters, index.shards)


@keeps_columns("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents of the index hold from
    all of them but the one with the largest id.

    Replaces ``text`` by the other lines, joined by line feeds, and adds
    ``n_lines`` (before) and ``n_dropped``; other columns stay (see
    ``keeps_columns``). A null text is one empty line and stays null."""
    repeated = index.counts.where(F.col("n_docs") >= min_docs).select(*KEY, "last_doc")
    drops = (index.references.join(repeated, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct(*KEY)).alias("_drops")))

    @F.arrow_udf("struct<text string, n_lines long, n_dropped long>")
    def clean(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts.to_pylist(), drops):
            lines = (text or "").split("\n")
            left = lines
            if drop.is_valid:
                halves = drop.values.flatten()
                keys = np.stack([np.asarray(h, "<i8") for h in halves], axis=1).tobytes()
                keys = {keys[i:i + 16] for i in range(0, len(keys), 16)}
                left = [line for line in lines if line_key(line, min_chars) not in keys]
            rows.append({"text": None if text is None else "\n".join(left), "n_lines": len(lines),
                         "n_dropped": len(lines) - len(left)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    cleaned = (docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
               .withColumn("_clean", clean("text", "_drops")))
    return cleaned.select(*[F.col("_clean.text").alias(c) if c == "text" else c for c in docs.columns],
                          "_clean.n_lines", "_clean.n_dropped")


def dedup_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, index_documents(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
