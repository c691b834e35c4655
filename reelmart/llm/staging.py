"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmart.session import new_folder


_folders: dict[int, str] = {}


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared folder and return
    the stored rows. Later reads prune columns, need no recomputation and
    survive the loss of any executor."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[id(stored)] = path
    return stored


def unstage(stored: DataFrame) -> None:
    """Remove the files behind a result of ``stage`` that nothing reads any more."""
    sc = stored.sparkSession.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(_folders.pop(id(stored)))
    target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)
