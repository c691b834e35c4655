"""Document collections: read with a declared partial schema, write one
document per row with the key as ``_id``.

The format is a Spark data source name, so a document-store connector plugs in
the same way as the default JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, source: str, schema, fmt: str = "json",
                   options: dict | None = None) -> DataFrame:
    """Scan a collection with a declared schema (no inference pass)."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(source)


def write_documents(df: DataFrame, key: str, target: str, fmt: str = "json",
                    mode: str = "errorifexists", options: dict | None = None) -> None:
    """Write one document per row, the key column renamed to ``_id``."""
    (df.withColumnRenamed(key, "_id").write.format(fmt).mode(mode)
       .options(**(options or {})).save(target))
