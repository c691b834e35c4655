"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint folder the jobs use to cut lineage and keep streaming state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# broadcast conversion and skew-join splitting), UTC time and ANSI mode.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "reelmart", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults.

    On a cluster, leave ``master`` unset and let spark-submit choose it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; a folder already set on the
    SparkContext counts too. Only a local-mode session without one gets a fresh
    private folder, because a machine-local folder is useless to executors on
    other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="reelmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the shared checkpoint folder. Whatever is written
    there is removed when the application ends."""
    path = scratch_path(spark, purpose)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def materialize(df):
    """Checkpoint ``df`` to the shared folder, computing it once.

    An eager checkpoint runs the plan to count it and again to write it; a
    cache in between makes the write read the counted rows instead. The cache
    is released once the files are written: the returned frame reads them."""
    checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
