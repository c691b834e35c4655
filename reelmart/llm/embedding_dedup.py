"""Near duplicates among embeddings, by Euclidean locality-sensitive hashing.

Each of several tables puts a normalised vector into a bucket named by its
quantised projections on random directions. Vectors that share a bucket are
compared exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.components import connected_components
from reelmart.llm.staging import stage
from reelmart.llm.tables import read_table

# Width of a projection's steps. With it, two unit vectors agree on one
# projection with these probabilities at cosine 0.9 and at cosine 0.
STEP, AGREE_NEAR, AGREE_FAR = 2.0, 0.821, 0.486
# Chance that a pair at the threshold itself shares no bucket.
MISSED = 0.02
# Rows compared at once; larger buckets are compared block by block.
BLOCK = 1024


def table_plan(vectors: int) -> tuple[int, int]:
    """Projections per table, enough to leave an unrelated vector a bucket of a
    few hundred others, and the number of tables that then finds nearly all
    pairs."""
    projections = max(6, math.ceil(math.log(max(1, vectors) / 700) / -math.log(AGREE_FAR)))
    return projections, math.ceil(math.log(MISSED) / math.log(1 - AGREE_NEAR ** projections))


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length 1 in double precision; None for those that are null,
    empty, zero or hold a null or a component that is not finite."""
    found = []
    for vector in column:
        values = None
        if vector.is_valid and len(vector.values) and not vector.values.null_count:
            values = vector.values.to_numpy().astype(np.float64)
            largest = np.abs(values).max()
            values = values / largest if 0 < largest < np.inf else None  # NaN fails the test too
            values = None if values is None else values / np.linalg.norm(values)
        found.append(values)
    return found


def hash_vectors(vectors: DataFrame, projections: int, tables: int, seed: int = 0) -> DataFrame:
    """``node`` and, for vectors that can be compared, ``unit`` (doubles) and
    ``buckets``, one hash for each table."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = {}
        for batch in batches:
            units = unit_vectors(batch["embedding"])
            rows = [i for i, u in enumerate(units) if u is not None]
            buckets = np.zeros((len(rows), tables), np.int64)
            sizes = np.array([len(units[i]) for i in rows])
            for size in np.unique(sizes):
                if size not in drawn:
                    random = np.random.default_rng([seed, int(size)])
                    drawn[size] = (random.standard_normal((size, tables * projections)),
                                   random.uniform(0, STEP, tables * projections), random.integers(1, 2**62, projections) | 1)
                directions, shifts, factors = drawn[size]
                mine = np.flatnonzero(sizes == size)
                steps = np.floor((np.stack([units[rows[i]] for i in mine]) @ directions + shifts) / STEP).astype(np.int64)
                buckets[mine] = (steps.reshape(len(mine), tables, projections) * factors).sum(axis=2) + size
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(rows, pa.int64())), pa.array([units[i].tobytes() for i in rows], pa.binary()),
                 pa.array(list(buckets), pa.list_(pa.int64()))], ["node", "unit", "buckets"])

    return vectors.mapInArrow(project, "node long, unit binary, buckets array<long>")


def _compare(min_cosine: float):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Links of one pair of blocks in a bucket: per vector how many it has
        that no earlier table finds, weighted by copies, and an edge to the
        smallest vector it is connected with here."""
        table, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        node, copies, block = (rows[c].to_numpy() for c in ("node", "n", "block"))
        units = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(len(rows), -1)
        buckets = np.array(rows["buckets"].to_pylist(), np.int64).reshape(len(rows), -1)
        root, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        order = np.argsort(node)
        node, copies, block, units, buckets = (x[order] for x in (node, copies, block, units, buckets))
        ones, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
        ends = []
        for start in range(0, len(ones), BLOCK):
            part = ones[start:start + BLOCK]
            for begin in range(0, len(others), BLOCK):
                a, b = np.nonzero(units[part] @ units[others[begin:begin + BLOCK]].T >= min_cosine)
                a, b = part[a], others[begin:begin + BLOCK][b]
                a, b = (a[a < b], b[a < b]) if low == high else (a, b)
                new = ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)
                np.add.at(links, a[new], copies[b[new]])
                np.add.at(links, b[new], copies[a[new]])
                ends.append((a.astype(np.int32), b.astype(np.int32)))
        a, b = (np.concatenate(x) for x in zip(*ends)) if ends else (root[:0], root[:0])
        while True:
            least = root.copy()
            np.minimum.at(least, a, root[b])
            np.minimum.at(least, b, root[a])
            least = least[least]
            if (least == root).all():
                break
            root = least
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pa.table({"a": node[linked], "b": node[root[linked]], "links": links[linked]})

    return compare


def link_embeddings(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine reaches
    ``min_cosine`` and group them.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept``, true for that one. Equal vectors are compared once for all. A
    vector that is null, empty, zero or not finite links with nothing, and so
    does a row without an id. Vectors of different lengths aren't compared. A
    pair at the threshold is missed with a chance of 2 percent, a closer one
    far less often; none below it is linked."""
    vectors = vectors.select("vec_id", "embedding")
    distinct = stage(vectors.where("vec_id is not null and embedding is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n")), "vectors")
    hashed = stage(hash_vectors(distinct.select("node", "embedding"), *table_plan(distinct.count()))
                   .join(distinct.select("node", "n"), "node"), "hashed-vectors")
    bucket = ["table", "bucket"]
    placed = hashed.select("*", F.posexplode("buckets").alias(*bucket))
    sizes = (hashed.select(F.posexplode("buckets").alias(*bucket)).groupBy(*bucket).agg(F.count(F.lit(1)).alias("m"))
             .where("m > 1").withColumn("blocks", F.ceil(F.col("m") / BLOCK).cast("int")))
    # A row meets every block of its bucket; a bucket of one block is one group.
    own, each = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = (placed.join(sizes, bucket).withColumn("block", own).withColumn("other", F.explode(each))
            .select(*bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "node", "n", "block", "unit", "buckets"))
    found = stage(rows.groupBy(*bucket, "low", "high").applyInArrow(_compare(min_cosine), "a long, b long, links long"),
                  "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("id", "node")
    nodes = (distinct.join(hashed.select("node", F.lit(True).alias("usable")), "node", "left")
             .join(links, "node", "left").join(components, "node", "left")
             .select("embedding", "usable", F.coalesce("component", "node").alias("component"),
                     (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    linked = F.col("usable") & F.col("vec_id").isNotNull()
    return (vectors.join(nodes, "embedding", "left")
            .select("vec_id", F.when(linked, F.col("links")).otherwise(0).alias("n_links"),
                    F.when(linked, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def link_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates of the whole ``embeddings`` table."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
