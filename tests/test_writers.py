"""Write steps: text outputs, table reloads, document collections, the
conversion pipeline over gzip files, the upsert writer and the keyed table."""

import glob
import gzip
import json
import os
import random

import pytest

from reelmart.operators.keyed import KeySpec, create_keyed_table
from reelmart.plans import catalog, movies, ratings, tags
from reelmart.sources.text_io import read_key_value_text


def _movie_text(spark, sf_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(sf_dir, "movie_lines.parquet")).orderBy("line_id").collect()
    path = tmp_path / "movies.csv"
    path.write_text("\n".join(r.line for r in lines) + "\n", encoding="utf-8")
    return str(path)


def test_genre_count_text_outputs(spark, sf_dir, tmp_path):
    src = _movie_text(spark, sf_dir, tmp_path)
    out = str(tmp_path / "counts")
    movies.run_genre_counts(spark, src, out)
    back = {r.key: r.value for r in read_key_value_text(spark, out).collect()}
    want = {r.genre: r["count"] for r in movies.genre_counts_job(spark, sf_dir).collect()}
    assert back == want
    with pytest.raises(Exception):
        movies.run_genre_counts(spark, src, out)
    sorted_out = str(tmp_path / "sorted")
    movies.run_genre_counts_sorted(spark, src, sorted_out)
    lines = []
    for part in sorted(glob.glob(os.path.join(sorted_out, "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as f:
            lines += [ln.rstrip("\n") for ln in f if ln.strip()]
    counts = [int(ln.rsplit("\t", 1)[1]) for ln in lines]
    assert counts == sorted(counts)


def test_table_loads_replace_contents(spark, sf_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(sf_dir, "movie_lines.parquet"))
    loc = str(tmp_path / "movies_table")
    movies.load_movies_table(spark, lines, "movies_t", location=loc)
    movies.load_movies_table(spark, lines, "movies_t", location=loc)
    assert spark.table("movies_t").count() == lines.count()
    movies.load_movies_table(spark, lines, "movies_t", mode="csv", location=loc)
    assert spark.table("movies_t").count() == movies.movies_csv(lines).count()
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    rloc = str(tmp_path / "ratings_table")
    movies.load_ratings_table(spark, r, "ratings_t", location=rloc)
    movies.load_ratings_table(spark, r, "ratings_t", location=rloc)
    assert spark.table("ratings_t").exceptAll(r).count() == 0 and r.exceptAll(spark.table("ratings_t")).count() == 0
    assert os.path.exists(os.path.join(sf_dir, "movie_lines.parquet"))
    spark.sql("DROP TABLE movies_t")
    spark.sql("DROP TABLE ratings_t")


def test_tag_index_documents(spark, sf_dir, tmp_path):
    out = str(tmp_path / "index")
    tags.run_movie_ids_by_tag(spark, os.path.join(sf_dir, "tag_docs.parquet"), out)
    docs = spark.read.json(out)
    assert set(docs.columns) == {"_id", "movie_ids"}
    want = {r.tag: r.movie_ids for r in tags.movie_ids_by_tag_job(spark, sf_dir).collect()}
    assert {r["_id"]: r.movie_ids for r in docs.collect()} == want


def test_conversion_pipeline_over_gzip_files(spark, sf_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(sf_dir, "product_dump.parquet")).orderBy("line_no").collect()
    raw = tmp_path / "raw"
    raw.mkdir()
    half = len(rows) // 2
    for i, chunk in enumerate([rows[:half], rows[half:]]):
        with gzip.open(raw / f"dump-{i}.gz", "wt", encoding="utf-8") as f:
            f.write("\n".join(r.line for r in chunk) + "\n")
    out = tmp_path / "out"
    catalog.run_catalog_etl(spark, str(raw / "*.gz"), str(out / "catalog"), str(out / "rejects"),
                            str(out / "batches"))
    got = spark.read.parquet(str(out / "catalog"))
    want = catalog.catalog_etl_job(spark, sf_dir)
    assert sorted(r.asin for r in got.collect()) == sorted(r.asin for r in want.collect())
    rejects = spark.read.parquet(str(out / "rejects"))
    assert rejects.count() == catalog.catalog_etl_rejects_job(spark, sf_dir).count()
    batches = catalog.import_put_batches(spark, str(out / "batches"))
    assert batches.count() == got.count()
    numbered = catalog.pd_src.read_dump_lines(spark, str(raw / "*.gz")).orderBy("line_no").collect()
    assert [r.line for r in numbered] == [r.line for r in rows]


def test_keyed_table_declaration(spark, tmp_path):
    loc = str(tmp_path / "songs")
    create_keyed_table(spark, "songs_t", "Artist STRING, SongTitle STRING, AlbumTitle STRING",
                       KeySpec("Artist", "SongTitle"), location=loc, buckets=4)
    create_keyed_table(spark, "songs_t", "Artist STRING, SongTitle STRING, AlbumTitle STRING",
                       KeySpec("Artist", "SongTitle"), location=loc, buckets=4)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES songs_t").collect()}
    assert props["hash_key"] == "Artist" and props["range_key"] == "SongTitle"
    spark.sql("DROP TABLE songs_t")


def test_command_line(spark, sf_dir, tmp_path):
    from reelmart import cli
    src = _movie_text(spark, sf_dir, tmp_path)
    cli.main(["genre-counts", src, str(tmp_path / "cli-counts")])
    assert read_key_value_text(spark, str(tmp_path / "cli-counts")).count() == movies.genre_counts_job(spark, sf_dir).count()
    cli.main(["movie-ids-by-tag", os.path.join(sf_dir, "tag_docs.parquet"), str(tmp_path / "cli-index"),
              "--early-users"])
    assert spark.read.json(str(tmp_path / "cli-index")).count() == \
        tags.movie_ids_by_tag_early_users_job(spark, sf_dir).count()


def test_tag_index_from_json_lines(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(sf_dir, "tag_docs.parquet")).collect()
    src = tmp_path / "docs"
    src.mkdir()
    (src / "part-0.jsonl").write_text("\n".join(r.doc for r in docs) + "\n", encoding="utf-8")
    out = str(tmp_path / "index")
    tags.run_movie_ids_by_tag(spark, str(src), out, fmt="jsonl", user_below=tags.EARLY_USER_LIMIT)
    want = {r.tag: r.movie_ids for r in tags.movie_ids_by_tag_early_users_job(spark, sf_dir).collect()}
    assert {r["_id"]: r.movie_ids for r in spark.read.json(out).collect()} == want


def test_tags_and_ratings_tables(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(sf_dir, "tag_docs.parquet"))
    movies.load_tags_table(spark, docs, "tags_t", location=str(tmp_path / "tags"))
    movies.load_tags_table(spark, docs, "tags_t", location=str(tmp_path / "tags"))
    t = spark.table("tags_t")
    assert t.count() == docs.count()
    typed = {(r.userId, r.movieId, r.tag, r.timestamp) for r in movies.tags_rows(docs).collect()}
    assert {(r.userId, r.movieId, r.tag, r.timestamp) for r in t.collect()} == typed
    # A userId written as a string and a float movieId stay readable or NULL.
    row = movies.tags_rows(spark.createDataFrame(
        [("1", '{"userId":"37","movieId":21.0,"tag":"x","timestamp":5}')], "doc_id string, doc string")).first()
    assert (row.userId, row.movieId, row.tag, row.timestamp) == (37, None, "x", 5)
    spark.sql("DROP TABLE tags_t")


def test_line_numbers_of_split_files(spark, tmp_path):
    want = [f"{name}{i}" if i % 3 else "" for name in "ab" for i in range(4000)]
    for k, name in enumerate("ab"):
        (tmp_path / f"{name}.txt").write_text("\n".join(want[4000 * k:4000 * (k + 1)]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rows = catalog.pd_src.read_dump_lines(spark, str(tmp_path / "*.txt")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows.sort(key=lambda r: r.line_no)
    assert len({r.line_no for r in rows}) == len(want)
    assert [r.line for r in rows] == want


def test_movie_documents_are_keyed_by_movie(spark, sf_dir, tmp_path):
    out, tables = str(tmp_path / "movies"), ("doc_movies", "doc_ratings", "doc_tags")
    for n in range(2):  # a second run reloads the same contents
        ratings.run_movie_documents(spark, sf_dir, f"{out}-{n}", tables=tables)
        for table, source in zip(tables, ("movie_lines", "user_ratings", "user_tags")):
            assert spark.table(table).count() == spark.read.parquet(os.path.join(sf_dir, f"{source}.parquet")).count()
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    out += "-1"
    written = {r._id: r.title for r in spark.read.json(out).collect()}
    assert written == {r.movieId: r.title for r in ratings.movie_documents_job(spark, sf_dir).collect()}
