"""Streams over a table split into many files equal the batch jobs, also
when the query stops part-way and restarts from its checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from reelmart.plans import catalog, movies, ratings, tags
from reelmart.streaming import jobs
from reelmart.streaming.sinks import KeyedBatchSink, run_available, table_stream
from tests.conftest import as_multiset


def _split(spark, src, order, out, parts=4):
    df = spark.read.parquet(src)
    if dict(df.dtypes)[order] == "string":
        df = df.withColumn("_o", F.pmod(F.xxhash64(order), F.lit(1000)))
        order = "_o"
    # Write arrival-ordered slices as separate files, one write per slice.
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        df.where(cond).drop("_o").coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"part{i}"))
    return os.path.join(out, "part*")


def _files(spark, pattern, folder):
    import glob
    import shutil
    os.makedirs(folder)
    for i, p in enumerate(sorted(glob.glob(pattern))):
        for f in sorted(glob.glob(os.path.join(p, "*.parquet"))):
            shutil.copy(f, os.path.join(folder, f"{i:03d}.parquet"))
            os.utime(os.path.join(folder, f"{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.fixture
def split_table(spark, sf_dir, tmp_path):
    def make(name, order):
        pattern = _split(spark, os.path.join(sf_dir, f"{name}.parquet"), order, str(tmp_path / f"{name}-slices"))
        return _files(spark, pattern, str(tmp_path / f"{name}-files"))
    return make


def _run_twice(start, stream_of, sink_args):
    """Run one file, stop, then restart from the checkpoint for the rest."""
    run_available(start(stream_of(1), *sink_args))
    run_available(start(stream_of(None), *sink_args))


def test_genre_counts_stream(spark, sf_dir, split_table, tmp_path):
    folder = split_table("movie_lines", "line_id")
    sink = KeyedBatchSink(str(tmp_path / "out"), ["genre"])
    ck = str(tmp_path / "ck")
    _run_twice(jobs.start_genre_counts, lambda n: table_stream(spark, folder, n), (sink, ck))
    assert len(sink.stored(spark).select("_batch").distinct().collect()) >= 2
    # A snapshot taken now answers the same, alone or with later batches.
    last = max(r["_batch"] for r in sink.stored(spark).select("_batch").distinct().collect())
    sink.compact(spark, last)
    assert sorted(r["_batch"] for r in sink.stored(spark).select("_batch").distinct().collect()) == [last]
    want = movies.genre_counts_job(spark, sf_dir)
    assert as_multiset(sink.current(spark).select("genre", "count").collect()) == as_multiset(want.collect())


def test_tag_index_and_latest_ratings_streams(spark, sf_dir, split_table, tmp_path):
    docs = split_table("tag_docs", "doc_id")
    sink = KeyedBatchSink(str(tmp_path / "tags"), ["tag"], compact_every=1)
    _run_twice(jobs.start_tag_index, lambda n: table_stream(spark, docs, n), (sink, str(tmp_path / "ck1")))
    assert as_multiset(sink.current(spark).select("tag", "movie_ids").collect()) == \
        as_multiset(tags.movie_ids_by_tag_job(spark, sf_dir).collect())
    rat = split_table("user_ratings", "timestamp")
    sink2 = KeyedBatchSink(str(tmp_path / "ratings"), ["userId", "movieId"])
    _run_twice(jobs.start_latest_ratings, lambda n: table_stream(spark, rat, n), (sink2, str(tmp_path / "ck2")))
    assert as_multiset(sink2.current(spark).select("userId", "movieId", "rating", "timestamp").collect()) == \
        as_multiset(ratings.latest_rating_per_user_movie_job(spark, sf_dir).collect())
    sink3 = KeyedBatchSink(str(tmp_path / "daily"), ["movieId", "day"])
    _run_twice(jobs.start_daily_rating_counts, lambda n: table_stream(spark, rat, n), (sink3, str(tmp_path / "ck3")))
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet")).where("timestamp is not null")
    want = r.groupBy("movieId", F.to_date(F.timestamp_seconds("timestamp")).alias("day")).count()
    assert as_multiset(sink3.current(spark).select("movieId", "day", "ratings").collect()) == \
        as_multiset(want.collect())


def test_snapshot_cut_short_is_written_again(spark, tmp_path):
    sink = KeyedBatchSink(str(tmp_path / "out"), ["k"], compact_every=2)
    for batch in range(3):
        sink.write_batch(spark.createDataFrame([("a", batch), (f"b{batch}", batch)], "k string, v int"), batch)
    want = {("a", 2), ("b0", 0), ("b1", 1), ("b2", 2)}
    # A stop while the snapshot is written leaves a folder without its mark.
    for name in os.listdir(tmp_path / "out" / "snapshot=2"):
        os.remove(tmp_path / "out" / "snapshot=2" / name)
    assert {tuple(r) for r in sink.current(spark).select("k", "v").collect()} == want
    for _ in range(2):  # replays after a broken and after a complete snapshot
        sink.write_batch(spark.createDataFrame([("a", 2), ("b2", 2)], "k string, v int"), 2)
        assert {tuple(r) for r in sink.current(spark).select("k", "v").collect()} == want
        assert sink.stored(spark).count() == 4


def test_late_events_change_their_hour(spark, tmp_path):
    folder = tmp_path / "events"
    for i, day in enumerate(["2024-01-03", "2024-01-01", "2024-01-03"]):
        rows = spark.sql(f"SELECT 'f' AS function_name, timestamp'{day} 12:00:00' AS received_at")
        rows.coalesce(1).write.parquet(str(tmp_path / f"slice{i}"))
    _files(spark, str(tmp_path / "slice*"), str(folder))
    sink = KeyedBatchSink(str(tmp_path / "out"), ["function_name", "window_start"])
    run_available(jobs.start_hourly_lookup_counts(table_stream(spark, str(folder), 1), sink, str(tmp_path / "ck")))
    found = {(r.window_start.day, r.events) for r in sink.current(spark).collect()}
    assert found == {(1, 1), (3, 2)}
    assert sink.stored(spark).count() == 3  # the first window of 3 January was reported twice


def test_rows_dropped_behind_a_watermark_raise(spark, tmp_path):
    folder = tmp_path / "events"
    for i, day in enumerate(["2024-01-03", "2024-01-02", "2024-01-01"]):
        rows = spark.sql(f"SELECT 'f' AS function_name, timestamp'{day} 12:00:00' AS received_at")
        rows.coalesce(1).write.parquet(str(tmp_path / f"slice{i}"))
    _files(spark, str(tmp_path / "slice*"), str(folder))
    counts = (table_stream(spark, str(folder), 1).withWatermark("received_at", "10 minutes")
              .groupBy(F.window("received_at", "1 hour")).count())
    stream = (counts.writeStream.outputMode("append").format("parquet").option("path", str(tmp_path / "out"))
              .option("checkpointLocation", str(tmp_path / "ck")))
    with pytest.raises(RuntimeError, match="later than the watermark"):
        run_available(stream)
