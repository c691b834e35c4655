"""Plain-text lines and ``key<TAB>value`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path) -> DataFrame:
    """One row per text line, in a ``value`` column; gzip files are read too.
    Lines end at a newline only, so a carriage return stays in the line."""
    return spark.read.option("lineSep", "\n").text(path)


def write_key_value_text(df: DataFrame, key: str, value: str, path: str, ordered: bool = False) -> None:
    """Write ``key<TAB>value`` lines to a new folder; fail if it exists.

    With ``ordered`` the frame's sort order is kept: Spark writes a range-
    partitioned, sorted frame as part files whose name order is the row order.
    """
    out = df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    out.write.mode("errorifexists").text(path)


def read_key_value_text(spark: SparkSession, path, value_type: str = "bigint") -> DataFrame:
    """Split each line at its first tab into ``key`` and a typed ``value``."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.get(parts, 0).alias("key"),
        F.get(parts, 1).try_cast(value_type).alias("value"))
