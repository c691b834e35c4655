"""Stream sources over table folders and exactly-once keyed sinks.

A keyed sink stores each micro-batch's rows under its own batch folder,
overwriting that folder when a batch is replayed, so a restart from the
checkpoint never loses or doubles rows. Readers resolve the current row per
key from the stored batches (merge on read)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"


def table_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table given as one file or as a folder of files; files
    are taken in arrival order, ``max_files_per_trigger`` per micro-batch."""
    schema = spark.read.parquet(table_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(table_path):
        reader = reader.option("pathGlobFilter", os.path.basename(table_path))
        return reader.parquet(os.path.dirname(table_path))
    return reader.parquet(table_path)


def _child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


class KeyedBatchSink:
    """Per-batch folders of rows keyed by ``keys``; the current row of a key is
    the one with the largest ``order`` (batch id by default).

    Every ``compact_every`` batches the current rows are written once more as
    a snapshot folder; readers take the newest snapshot plus the batches after
    it, so reading stays bounded however long the stream runs. Snapshots and
    batch folders are written with overwrite, so a replayed batch rewrites the
    same files."""

    def __init__(self, path: str, keys: list[str], order: list[str] | None = None, compact_every: int = 20):
        self.path = path
        self.keys = keys
        self.order = order or [BATCH_COL]
        self.compact_every = compact_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch under its own folder (a replay overwrites it) and snapshot every few batches."""
        (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}")))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def _ids(self, spark: SparkSession, prefix: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in _child_folders(spark, self.path)
                      if n.startswith(prefix + "=") and n.split("=", 1)[1].isdigit())

    def _complete(self, spark: SparkSession, name: str) -> str | None:
        """The path of a folder that was written to its end, which Spark marks
        with a file; None if the stream stopped while writing it."""
        path = os.path.join(self.path, name)
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        return path if mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark) else None

    def stored(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest complete snapshot and the batches after it. With ``upto``,
        later batches are left out and only snapshots before it count, so that
        its own snapshot can be written again from them."""
        since, paths = -1, []
        for s in reversed(self._ids(spark, "snapshot")):
            if (upto is None or s < upto) and (path := self._complete(spark, f"snapshot={s}")):
                since, paths = s, [path]
                break
        batches = [b for b in self._ids(spark, "batch") if b > since and (upto is None or b <= upto)]
        return spark.read.parquet(*paths, *filter(None, (self._complete(spark, f"batch={b}") for b in batches)))

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current row of every key: the stored row with the largest order."""
        rows = self.stored(spark, upto)
        values = [c for c in rows.columns if c not in self.keys]
        best = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in self.order]))
        return (rows.groupBy(*self.keys).agg(best.alias("_cur"))
                .select(*self.keys, *[F.col(f"_cur.{c}").alias(c) for c in values]).drop(BATCH_COL))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current rows of all batches up to ``upto`` as a snapshot."""
        cur = self.current(spark, upto).withColumn(BATCH_COL, F.lit(upto).cast("long"))
        cur.write.mode("overwrite").parquet(os.path.join(self.path, f"snapshot={upto}"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) unless the session already chose a provider: the state of
    a per-key aggregate grows with its number of keys and would not fit in
    executor memory. Applies to queries started afterwards."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def fail_on_late_rows(query) -> None:
    """Stop the query and raise an error if it dropped rows that came after
    their window had closed; its result would lack them."""
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        query.stop()
        raise RuntimeError(f"{late} rows came later than the watermark allows and were dropped; "
                           "raise the delay or deliver files in arrival order")


def run_available(query_writer) -> None:
    """Start a stream with the available-now trigger and wait until it has
    processed everything that had arrived. Raises an error if the stream failed
    or dropped late rows."""
    q = query_writer.trigger(availableNow=True).start()
    while not q.awaitTermination(2):
        fail_on_late_rows(q)
    fail_on_late_rows(q)
