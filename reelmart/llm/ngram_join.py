"""Joining near-duplicate documents by the Jaccard similarity of their shingles.

Two sets with a similarity of 0.75 or more share one of their rarest shingles:
of s, the rarest s - ceil(0.75 s) + 1. Only these prefixes are joined. Sizes,
positions in the prefix and a coarse histogram of each set rule out most of the
pairs found; the others are compared once, set by set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reelmart.llm.components import connected_components
from reelmart.llm.shingles import shingle_sets
from reelmart.llm.staging import stage
from reelmart.llm.tables import read_table

# Similarity in hundredths.
SIMILAR = 75
# Counters that rank shingles by how common they are, in so many equal parts.
COUNTERS, PARTS = 1 << 22, 64
# Ranges of hashes in the histogram of a set.
RANGES = 64
# A shingle in more prefixes than this is first joined by hubs, in so many rounds.
SMALL_GROUP, HUB_ROUNDS = 32, 2
# Bits of the filter for the documents that are compared.
FILTER_BITS = 1 << 22


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How common shingles are, over all documents: a rank of 0-255 for each of
    four million groups of hashes. The result has the same size for any input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                seen[(shingles % COUNTERS).astype(np.int64)] += 1
        kind = np.uint8 if seen.max() < 256 else np.uint32
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array([p.astype(kind).tobytes() for p in np.split(seen, PARTS)])],
            ["part", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, seen in zip(batch["part"].to_pylist(), batch["seen"]):
                raw = seen.as_py()
                kind = np.uint8 if len(raw) == COUNTERS // PARTS else np.uint32
                totals[part] = totals.get(part, 0) + np.frombuffer(raw, kind).astype(np.int64)
        ranks = [np.minimum(255, 6 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(ranks, pa.binary())],
                                         ["part", "seen"])

    schema = "part int, seen binary"
    rows = (docs.select("text").mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema)).collect()
    ranks = np.zeros((PARTS, COUNTERS // PARTS), np.uint8)
    for part, seen in rows:
        ranks[part] = np.frombuffer(seen, np.uint8)
    return ranks.reshape(-1)


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` of its set, ``one`` and ``two``
    (a 128-bit digest of the set) and ``histogram``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"]):
                counts = np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype(np.uint32)
                rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                             int((s * (s | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)), counts.tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "size", "one", "two", "histogram"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, size long, one long, two long, histogram binary")


def rare_prefixes(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Per row of ``docs``, ``doc_id``, ``size`` and the rarest shingles of its
    set that any similar set must share, rarest first."""
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prefixes = [], []
            for s in shingle_sets(batch["text"]):
                order = np.argsort(ranks.value[(s % COUNTERS).astype(np.int64)], kind="stable")
                sizes.append(len(s))
                prefixes.append(s[order[:len(s) + SIMILAR * -len(s) // 100 + 1] if len(s) else order].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes or [np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), prefix],
                                             ["doc_id", "size", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(choose, "doc_id long, size long, prefix array<long>")


def shared_shingles(prefixes: DataFrame) -> DataFrame:
    """One row (``shingle``, ``node``, ``size``, ``place``) for each shingle that
    at least two prefixes hold and each of these. Rows are sorted by shingle and
    pass through once."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, open_ = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            shingle = batch["shingle"].to_numpy()
            same = shingle[1:] == shingle[:-1]
            shared = np.append(False, same) | np.append(same, False)
            if open_ is not None:
                shared[0] |= shingle[0] == open_
            # The last row may share its shingle with the next batch.
            held = None if shared[-1] else batch.slice(batch.num_rows - 1)
            open_ = shingle[-1] if shared[-1] else None
            yield batch.filter(pa.array(shared))

    rows = prefixes.select(F.col("doc_id").alias("node"), F.col("size").cast("int"), F.posexplode("prefix").alias("place", "shingle"))
    rows = rows.select("shingle", "node", "size", "place")
    return rows.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(keep, rows.schema)


def _may_match(a: str, b: str) -> Column:
    """Length and positional filters for two rows of one shingle. If it is the
    first they share, the sets share no more than it and what follows it."""
    one, two = (F.struct(F.col(f"{x}size").alias("s"), (F.col(f"{x}size") - F.col(f"{x}place")).alias("rest")) for x in (a, b))
    small, large = F.least(one["s"], two["s"]), F.greatest(one["s"], two["s"])
    return (small * 100 >= large * SIMILAR) & (
        F.least(one["rest"], two["rest"]) * (100 + SIMILAR) >= (one["s"] + two["s"]) * SIMILAR)


@F.arrow_udf(BooleanType())
def histograms_allow(one: pa.Array, two: pa.Array) -> pa.Array:
    """Whether two sets can be similar: in each range of hashes they share no
    more than the smaller count."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, RANGES).astype(np.int64) for x in (one, two))
    return pa.array(np.minimum(a, b).sum(axis=1) * (100 + SIMILAR) >= (a + b).sum(axis=1) * SIMILAR)


@F.arrow_udf(BooleanType())
def sets_match(one: pa.Array, two: pa.Array) -> pa.Array:
    """Whether the Jaccard similarity of two sets reaches the threshold."""
    found = []
    for a, b in zip(one, two):
        a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
        shared = len(a) + len(b) - len(np.union1d(a, b))
        found.append(100 * shared >= SIMILAR * (len(a) + len(b) - shared))
    return pa.array(found, pa.bool_())


def sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sets of the documents in ``nodes``, and of some others that a filter
    of fixed size takes for them: ``node``, ``shingles``."""
    places = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)).cast("int")
    wanted = np.zeros(FILTER_BITS, bool)
    for batch in nodes.select(places.alias("place")).distinct().toArrow().to_batches():
        wanted[batch["place"].to_numpy()] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch["place"].to_numpy()]))
            sets = [s.tobytes() for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "shingles"])

    rows = docs.select(F.col("doc_id").alias("node"), "text").where("node is not null").withColumn("place", places)
    return rows.mapInArrow(collect, "node long, shingles binary")


def _both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs with ``value`` of both sides as ``_a`` and ``_b``."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(value).alias(f"_{side}")), side)
    return pairs


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets are linked by a
    chain of similarities of 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of
    the group, for each row. Documents with equal sets are one node of the join.
    A document without words is alone; one without an id links with nothing and
    has a null group. A shingle in many prefixes first joins all of them to one
    hub after another; what these links don't connect is then joined in full, so
    large groups of copies need no pair of each two and no link is lost."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stage(describe_sets(docs), "shingle-sets")
    key = ["size", "one", "two"]
    known = sets.where("doc_id is not null and size > 0")
    nodes = stage(known.groupBy(*key).agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")), "shingle-nodes")
    copies = known.join(nodes.where("n > 1"), key).where("doc_id != node").select("doc_id")
    prefixes = rare_prefixes(docs.where("doc_id is not null"), shingle_ranks(docs)).join(copies, "doc_id", "left_anti")
    shared = stage(shared_shingles(prefixes), "shared-shingles")
    histograms = sets.join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "histogram").dropDuplicates(["node"])

    contents = components = checked = None
    for turn in range(HUB_ROUNDS + 1):
        rows = shared.withColumn("group", F.col("node"))
        if components is not None:
            rows = (shared.join(components.select(F.col("id").alias("node"), "component"), "node", "left")
                    .select(*shared.columns, F.coalesce("component", "node").alias("group")))
        # The original of a group of copies has the fewest rarer shingles, so it comes first.
        draw = F.col("place") if not turn else F.xxhash64("node", F.lit(turn))
        hub = F.struct(draw.alias("draw"), "node", "size", "place", "group")
        groups = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min(hub).alias("hub"),
                                             F.min("group").alias("low"), F.max("group").alias("high"))
        apart = groups.where("low != high")
        a = rows.select("shingle", *[F.col(c).alias(f"a_{c}") for c in ("node", "size", "place", "group")])
        large = apart.where(F.col("n") > SMALL_GROUP)
        if turn and large.isEmpty():
            break
        full = apart.where(F.col("n") <= SMALL_GROUP) if turn == 0 else large if turn == HUB_ROUNDS else None
        found = []
        if turn < HUB_ROUNDS:
            hubs = large.select("shingle", *[F.col(f"hub.{c}").alias(f"b_{c}") for c in ("node", "size", "place", "group")])
            found.append(a.join(hubs, "shingle"))
        if full is not None:
            members = a.join(full.select("shingle"), "shingle", "left_semi")
            b = members.select("shingle", *[F.col(f"a_{c}").alias(f"b_{c}") for c in ("node", "size", "place", "group")])
            found.append(members.join(b, "shingle").where("a_node < b_node"))
        pairs = [f.where("a_group != b_group").where(_may_match("a_", "b_"))
                 .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")) for f in found]
        pairs = (pairs[0].union(pairs[1]) if len(pairs) > 1 else pairs[0]).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stage(_both(pairs, histograms, "histogram").where(histograms_allow("_a", "_b")).select("a", "b"), "pairs")
        if turn and pairs.isEmpty() and turn < HUB_ROUNDS:
            continue
        if contents is None:
            ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(
                shared.join(large, "shingle", "left_semi").select("node"))
            contents = stage(sets_of(docs, ends).dropDuplicates(["node"]), "shingle-contents")
        matches = stage(_both(pairs, contents, "shingles").where(sets_match("_a", "_b")).select("a", "b"), "links")
        checked = pairs if checked is None else checked.union(pairs)
        # Groups found before stand for their links.
        links = matches if components is None else matches.union(components)
        components = stage(connected_components(links), "components")
    group = nodes.join(components, F.col("node") == F.col("id"), "left").select(
        *key, F.coalesce("component", "node").alias("component_id"))
    return (sets.drop("histogram").join(group, key, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of others: of each group the one
    with the smallest id, once; rows without an id all stay."""
    groups = similar_documents(docs).where("doc_id is not null and doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates of the whole ``documents`` table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
