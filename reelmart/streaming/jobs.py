"""Streaming jobs. Each ``start_*`` function wires a stream to its sinks and
checkpoint and returns the started query; each ``*_job(spark, data_dir)``
streams a whole table to completion into fresh folders under the shared
checkpoint folder and returns the resulting table.

State lives in Spark's state store and the checkpoint, so a restarted query
resumes where it stopped; sinks are exactly-once (keyed batch folders or the
file sink's own log)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans import catalog as catalog_plan
from reelmart.plans import keyed_tables, lookups, movies
from reelmart.session import scratch_path
from reelmart.sources import product_dump as pd_src
from reelmart.sources import tag_docs as td
from reelmart.sources.tables import (CATALOG_ITEMS, LOOKUP_EVENTS, MOVIE_LINES, PRODUCT_DUMP, PUT_REQUESTS,
                                     TAG_DOCS, USER_RATINGS, read_table, table_path)
from reelmart.streaming.sinks import KeyedBatchSink, prefer_rocksdb_state, run_available, table_stream

WINDOW = "1 hour"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, f"stream-{name}")
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


# ---------------------------------------------------------------- aggregations

def start_genre_counts(lines: DataFrame, sink: KeyedBatchSink, checkpoint: str):
    """Running genre counts; each batch emits the genres it changed."""
    counts = movies.genre_counts(lines)
    return (counts.writeStream.outputMode("update").foreachBatch(sink.write_batch)
            .option("checkpointLocation", checkpoint))


def start_tag_index(docs: DataFrame, sink: KeyedBatchSink, checkpoint: str):
    """Running set of movie ids per tag; changed tags are upserted per batch."""
    sets = (td.tag_movie_rows(docs).groupBy("tag")
            .agg(F.array_join(F.sort_array(F.collect_set("movie_id")), ", ").alias("movie_ids")))
    return (sets.writeStream.outputMode("update").foreachBatch(sink.write_batch)
            .option("checkpointLocation", checkpoint))


def start_latest_ratings(ratings: DataFrame, sink: KeyedBatchSink, checkpoint: str):
    """Current rating per (userId, movieId): the state keeps the largest
    (timestamp, rating), so an older late row never replaces it."""
    best = (ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("_b"))
            .select("userId", "movieId", F.col("_b.rating").alias("rating"), F.col("_b.timestamp").alias("timestamp")))
    return (best.writeStream.outputMode("update").foreachBatch(sink.write_batch)
            .option("checkpointLocation", checkpoint))


def start_daily_rating_counts(ratings: DataFrame, sink: KeyedBatchSink, checkpoint: str):
    """Ratings per movie and UTC day of the rating's own time. No watermark:
    late rows update their past day however late they come."""
    days = (ratings.where(F.col("timestamp").isNotNull())
            .select("movieId", F.to_date(F.timestamp_seconds("timestamp")).alias("day")))
    counts = days.groupBy("movieId", "day").agg(F.count(F.lit(1)).alias("ratings"))
    return (counts.writeStream.outputMode("update").foreachBatch(sink.write_batch)
            .option("checkpointLocation", checkpoint))


def start_hourly_lookup_counts(events: DataFrame, sink: KeyedBatchSink, checkpoint: str):
    """Requests per function in one-hour arrival windows. Each batch reports the
    windows that it changed; a late event thus replaces its window's count,
    however late it is. State grows by one row per function and hour."""
    counts = (events.groupBy(F.window("received_at", WINDOW).alias("w"), "function_name")
              .agg(F.count(F.lit(1)).alias("events"))
              .select("function_name", F.col("w.start").alias("window_start"), "events"))
    return (counts.writeStream.outputMode("update").foreachBatch(sink.write_batch)
            .option("checkpointLocation", checkpoint))


# ------------------------------------------------------------------ answers

def start_lookup_summaries(events: DataFrame, catalog: DataFrame, out: str, checkpoint: str):
    """Answer query-by-asin requests as they arrive (stream-static join with the
    product table), appended exactly once by the file sink."""
    answers = lookups.product_summaries(events, catalog)
    return (answers.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint))


# ------------------------------------------------------------- keyed merges

def start_catalog_upsert(puts: DataFrame, sink: KeyedBatchSink, quarantine: str, checkpoint: str):
    """Merge each batch of shop puts by asin: the batch's latest valid put per
    asin is stored with its request_id, invalid puts go to the quarantine."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's invalid puts and store its latest valid put per asin."""
        classified = keyed_tables.classify_puts(batch).persist()
        try:
            (classified.where(F.col("reason").isNotNull())
             .select("request_id", "table_name", "reason", "item")
             .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}")))
            valid = keyed_tables.typed_puts(classified, keyed_tables.SHOP, keyed_tables.SHOP_DECLARED)
            latest = keyed_tables.latest_per_key(valid, ["asin"], "request_id",
                                                 catalog_plan.CATALOG_COLUMNS[1:] + ["extra"])
            sink.write_batch(latest, batch_id)
        finally:
            classified.unpersist()
    return puts.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)


def upserted_catalog(spark: SparkSession, base: DataFrame, sink: KeyedBatchSink) -> DataFrame:
    """The product table as it stands: base rows replaced by the stored puts
    (largest request_id per asin)."""
    from reelmart.operators.keyed import upsert
    latest = sink.current(spark).drop("request_id")
    base_rows = base.select(*catalog_plan.CATALOG_COLUMNS).withColumn(
        "extra", F.create_map().cast("map<string,string>"))
    return upsert(base_rows, latest.select(*base_rows.columns), ["asin"])


def start_catalog_etl(dump: DataFrame, sink: KeyedBatchSink, quarantine: str, checkpoint: str):
    """Convert dump lines as they arrive: complete records merge into the
    catalog by asin (largest line_no wins), rejects append to the quarantine."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's rejected lines and store its latest complete record per asin."""
        classified = pd_src.classify_dump(batch).persist()
        try:
            (classified.where(F.col("reason").isNotNull()).select("line_no", "reason", "line")
             .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}")))
            ok = classified.where(F.col("reason").isNull())
            best = F.max_by(F.struct(*catalog_plan.CATALOG_COLUMNS[1:]), F.col("line_no"))
            latest = (ok.groupBy("asin").agg(best.alias("_b"), F.max("line_no").alias("line_no"))
                      .select("asin", *[F.col(f"_b.{c}").alias(c) for c in catalog_plan.CATALOG_COLUMNS[1:]],
                              "line_no"))
            sink.write_batch(latest, batch_id)
        finally:
            classified.unpersist()
    return dump.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)


# --------------------------------------------------------------- job wrappers

def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prefer_rocksdb_state(spark)
    return table_stream(spark, table_path(data_dir, name))


def stream_genre_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts kept by a stream over the movie lines; returns the current counts. Reads the
    tables of ``data_dir``."""
    out, ck = _paths(spark, "genre-counts")
    sink = KeyedBatchSink(out, ["genre"])
    run_available(start_genre_counts(_stream(spark, data_dir, MOVIE_LINES), sink, ck))
    return sink.current(spark).select("genre", "count")


def stream_tag_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag to movie ids index kept by a stream over the tag documents. Reads the tables of
    ``data_dir``."""
    out, ck = _paths(spark, "tag-index")
    sink = KeyedBatchSink(out, ["tag"])
    run_available(start_tag_index(_stream(spark, data_dir, TAG_DOCS), sink, ck))
    return sink.current(spark).select("tag", "movie_ids")


def stream_latest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per user and movie kept by a stream over the rating rows. Reads the tables of
    ``data_dir``."""
    out, ck = _paths(spark, "latest-ratings")
    sink = KeyedBatchSink(out, ["userId", "movieId"])
    run_available(start_latest_ratings(_stream(spark, data_dir, USER_RATINGS), sink, ck))
    return sink.current(spark).select("userId", "movieId", "rating", "timestamp")


def stream_daily_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie and UTC day kept by a stream; late rows update their day. Reads the tables
    of ``data_dir``."""
    out, ck = _paths(spark, "daily-ratings")
    sink = KeyedBatchSink(out, ["movieId", "day"])
    run_available(start_daily_rating_counts(_stream(spark, data_dir, USER_RATINGS), sink, ck))
    return sink.current(spark).select("movieId", "day", "ratings")


def stream_hourly_lookup_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per function and arrival hour kept by a stream; late events update their hour.
    Reads the tables of ``data_dir``."""
    out, ck = _paths(spark, "hourly-lookups")
    sink = KeyedBatchSink(out, ["function_name", "window_start"])
    run_available(start_hourly_lookup_counts(_stream(spark, data_dir, LOOKUP_EVENTS), sink, ck))
    return sink.current(spark).select("function_name", "window_start", "events")


def stream_lookup_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query-by-asin answers appended by a stream over the lookup events. Reads the tables of ``data_dir``."""
    out, ck = _paths(spark, "lookup-summaries")
    catalog = read_table(spark, data_dir, CATALOG_ITEMS)
    run_available(start_lookup_summaries(_stream(spark, data_dir, LOOKUP_EVENTS), catalog, out, ck))
    return spark.read.parquet(out)


def stream_catalog_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table after a stream of shop puts, merged by asin. Reads the tables of ``data_dir``."""
    out, ck = _paths(spark, "catalog-upsert")
    sink = KeyedBatchSink(os.path.join(out, "puts"), ["asin"], ["request_id"])
    run_available(start_catalog_upsert(_stream(spark, data_dir, PUT_REQUESTS), sink,
                                       os.path.join(out, "quarantine"), ck))
    return upserted_catalog(spark, read_table(spark, data_dir, CATALOG_ITEMS), sink)


def stream_catalog_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog kept by a stream over the dump lines, merged by asin. Reads the tables of
    ``data_dir``."""
    out, ck = _paths(spark, "catalog-etl")
    sink = KeyedBatchSink(os.path.join(out, "catalog"), ["asin"], ["line_no"])
    run_available(start_catalog_etl(_stream(spark, data_dir, PRODUCT_DUMP), sink,
                                    os.path.join(out, "quarantine"), ck))
    return sink.current(spark).select(*catalog_plan.CATALOG_COLUMNS, "line_no")


# DuckDB statements stating what the streams hold once every row has arrived.

STREAM_DAILY_RATING_COUNTS_SQL = """
SELECT movieId, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings
FROM user_ratings WHERE timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_HOURLY_LOOKUP_COUNTS_SQL = """
SELECT function_name, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS window_start, count(*) AS events
FROM lookup_events GROUP BY ALL
"""
