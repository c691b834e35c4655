"""Counting, distinct sets, ordered concatenation and positions.

All aggregates here combine map-side before the shuffle (partial
aggregation), so a key that holds a third of the rows still moves only one
partial row per map task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import checkpoint_dir, materialize


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Occurrences per key, as a 64-bit count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """The distinct (key, value) pairs."""
    return df.select(key, value).distinct()


def collect_distinct(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """The sorted set of distinct values per key (code-point order for text).
    The partial aggregate deduplicates within each map task first."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(value)).alias(name))


def join_distinct(df: DataFrame, key: str, value: str, name: str = "joined", sep: str = ", ") -> DataFrame:
    """The sorted distinct values per key joined by ``sep``, no trailing separator."""
    return df.groupBy(key).agg(F.array_join(F.sort_array(F.collect_set(value)), sep).alias(name))


def concat_ordered(df: DataFrame, key: str, order: list[str], text: str, name: str = "body") -> DataFrame:
    """One text per key: the fragments concatenated in ``order``, plus their
    number.

    Rows are range-partitioned on (key, order), so a key that holds a third
    of the rows spans many partitions. Each partition joins its slice of a
    key's fragments; only those slices, one per partition, meet for the final
    concatenation, which is as large as the text it returns."""
    sort_cols = [F.col(key)] + [F.col(c) for c in order]
    first = F.struct(*[F.col(c) for c in order])
    slices = (df.repartitionByRange(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .groupBy(key, "_pid")
              .agg(F.min(first).alias("_first"),
                   F.array_join(F.transform(
                       F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(text).alias("_t")))),
                       lambda e: e["_t"]), "").alias("_slice"),
                   F.count(F.lit(1)).alias("_n")))
    ordered = F.sort_array(F.collect_list(F.struct("_first", "_slice")))
    return slices.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda e: e["_slice"]), "").alias(name),
        F.sum("_n").cast("int").alias("n_items"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, pos: str = "pos") -> DataFrame:
    """Rows at positions 1..k of each group under ``order``.

    Spark plans a partial group limit before the shuffle for a row_number
    filter, so each map task forwards at most k rows per group and a hot group
    reaches its reducer already cut down."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def with_position(df: DataFrame, order: list[Column], pos: str = "pos", kind: str = "int") -> DataFrame:
    """Add the 1-based position of every row in a total order, without moving
    all rows to one task.

    The rows are range-partitioned and sorted on ``order``, checkpointed to
    freeze that layout, and each row's position is its partition's offset (a
    running sum over the per-partition counts, one row per partition) plus its
    index inside the partition. ``order`` must make rows distinct."""
    checkpoint_dir(df.sparkSession)
    laid = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_idx", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    laid = materialize(laid)
    sizes = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task running sum is bounded by the
    # number of partitions, not by the data.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = laid.join(F.broadcast(offsets), "_pid")
    cols = [c for c in df.columns]
    return out.select(*cols, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast(kind).alias(pos))


def counts_ranked(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Counts per key with ``pos``: ascending count, ties by key."""
    counts = count_by_key(df, key, count_name)
    return with_position(counts, [F.col(count_name).asc(), F.col(key).asc()])
