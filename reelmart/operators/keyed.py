"""Keyed tables: a hash key, an optional range key, whole-item upserts,
key lookups and key-condition queries, all as DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeySpec:
    """Primary key of a keyed table: a hash key and an optional range key."""

    hash_key: str
    range_key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The key columns, hash key first."""
        return [self.hash_key] + ([self.range_key] if self.range_key else [])


def create_keyed_table(spark: SparkSession, name: str, schema: str, keys: KeySpec,
                       location: str | None = None, buckets: int = 64) -> None:
    """Declare a keyed table if absent: Parquet files bucketed on the hash key
    and sorted on the key, with the key roles kept as table properties."""
    sort_cols = ", ".join(f"`{c}`" for c in keys.columns)
    props = f"'hash_key'='{keys.hash_key}'" + (f", 'range_key'='{keys.range_key}'" if keys.range_key else "")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
              f"CLUSTERED BY (`{keys.hash_key}`) SORTED BY ({sort_cols}) INTO {buckets} BUCKETS"
              f"{loc} TBLPROPERTIES ({props})")


def latest_per_key(puts: DataFrame, keys: list[str], seq: str, value_cols: list[str],
                   count_name: str | None = None) -> DataFrame:
    """The row with the largest ``seq`` per key (last put wins), optionally with
    the number of rows per key. ``max_by`` combines map-side, so a key that
    receives a third of all puts is reduced before the shuffle."""
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(seq)).alias("_best")
    aggs = [best, F.max(seq).alias(seq)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = puts.groupBy(*keys).agg(*aggs)
    extra = [count_name] if count_name else []
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in value_cols], seq, *extra)


def upsert(base: DataFrame, latest: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-item replacement: base rows whose key has a new item are dropped and
    the new items added. Attributes the new item lacks are NULL, never taken
    from the old item. Both inputs must be unique per key."""
    kept = base.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest, allowMissingColumns=True)


def put_items(base: DataFrame, puts: DataFrame, keys: KeySpec, seq: str) -> DataFrame:
    """Bulk put: per key the put with the largest ``seq`` replaces the whole
    item (or adds it); keys without puts keep their base item. A NULL key is
    an error, as a store rejects an item without its key."""
    cols = keys.columns
    checked = puts.withColumn(
        "_ok", F.when(F.greatest(*[F.col(c).isNull() for c in cols]),
                      F.raise_error(F.lit("put without a key"))).otherwise(F.lit(True)))
    values = [c for c in puts.columns if c not in cols and c != seq]
    latest = latest_per_key(checked.where(F.col("_ok")).drop("_ok"), cols, seq, values).drop(seq)
    return upsert(base, latest, cols)


def order_by_range_key(df: DataFrame, keys: KeySpec, index_range: str) -> DataFrame:
    """Index results in ascending range-key order, ties by the primary key."""
    return df.orderBy(F.col(index_range).asc(), *[F.col(c).asc() for c in keys.columns])


def key_equals(df: DataFrame, keys: KeySpec, hash_value, range_value=None) -> DataFrame:
    """Items whose hash key (and range key, when given) equal the values exactly."""
    cond = F.col(keys.hash_key) == F.lit(hash_value)
    if range_value is not None:
        cond = cond & (F.col(keys.range_key) == F.lit(range_value))
    return df.where(cond)


def range_condition(df: DataFrame, hash_key: str, hash_value, range_key: str, op: str, bound) -> DataFrame:
    """Hash-key equality plus a comparison on the range key (numeric when the
    column is numeric). A NULL range value never matches."""
    r = F.col(range_key)
    b = F.lit(bound)
    cmp = {"<": r < b, "<=": r <= b, ">": r > b, ">=": r >= b, "=": r == b}[op]
    return df.where((F.col(hash_key) == F.lit(hash_value)) & cmp)


def project_attributes(df: DataFrame, names: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Keep the named attributes; an absent one comes back as a typed NULL."""
    types = types or {}
    cols: list[Column] = []
    for n in names:
        cols.append(F.col(n) if n in df.columns else F.lit(None).cast(types.get(n, "string")).alias(n))
    return df.select(*cols)


def get_items(df: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Whole items for a table of requested keys; unknown keys give no row."""
    return df.join(requests.select(*keys), keys, "left_semi")


def first_match(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first item of a result in ``order`` (a top-1, no full sort)."""
    return df.orderBy(*order).limit(1)
