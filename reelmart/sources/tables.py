"""Access to the named input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs consume, by name.
MOVIE_LINES = "movie_lines"
USER_RATINGS = "user_ratings"
USER_TAGS = "user_tags"
TAG_DOCS = "tag_docs"
PRODUCT_DUMP = "product_dump"
CATALOG_ITEMS = "catalog_items"
PUT_REQUESTS = "put_requests"
LOOKUP_EVENTS = "lookup_events"
SPEC_PUTS = "spec_puts"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file (or folder) of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``; Catalyst prunes its columns and
    pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_for_parsing(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows out to ``partitions`` tasks before they are parsed, for a
    caller whose input arrives in few large splits, such as one gzip file. By
    default rows are parsed where they are read."""
    return df.repartition(partitions) if partitions else df
