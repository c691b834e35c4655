"""Tag-document jobs: the tag -> movie ids index (whole and for early users),
its edge list and reverse index, tag counts and tag-genre counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.aggregates import with_position
from reelmart.session import materialize
from reelmart.sources import tag_docs as td
from reelmart.sources.documents import write_documents
from reelmart.sources.movie_lines import latest_movies
from reelmart.sources.tables import MOVIE_LINES, TAG_DOCS, USER_TAGS, read_table

EARLY_USER_LIMIT = 100


def movie_ids_by_tag(docs: DataFrame, user_below: float | None = None, name: str = "movie_ids") -> DataFrame:
    """tag -> its distinct movie ids, sorted as text and joined by ', '.

    One shuffle: the set per tag is built map-side first, so repeated documents
    and a hot tag add no traffic beyond one partial set per task."""
    rows = td.tag_movie_rows(docs, user_below=user_below)
    return rows.groupBy("tag").agg(F.array_join(F.sort_array(F.collect_set("movie_id")), ", ").alias(name))


def movie_ids_by_tag_early_users(docs: DataFrame) -> DataFrame:
    """The index over documents whose userId is a JSON number below 100; the
    filter runs on the source rows before anything else."""
    return movie_ids_by_tag(docs, user_below=EARLY_USER_LIMIT)


def read_tag_collection(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """A tag-document collection as (doc_id, doc): a table with those columns
    in any Spark format, a table with typed columns, which stays as it is, or with ``fmt="jsonl"`` JSON Lines files whose lines
    are the documents (the line's position in its file stands in for the id).
    Either way every document is parsed by the same rules."""
    if fmt == "jsonl":
        lines = spark.read.option("lineSep", "\n").text(input_path)
        return lines.where(F.trim("value") != "").select(
            F.concat_ws(":", F.col("_metadata.file_path"), F.monotonically_increasing_id().cast("string"))
            .alias("doc_id"), F.col("value").alias("doc"))
    stored = spark.read.format(fmt).load(input_path)
    return stored.select("doc_id", "doc") if "doc" in stored.columns else stored


def run_movie_ids_by_tag(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet",
                         out_fmt: str = "json", user_below: float | None = None) -> None:
    """Read a tag-document collection and write one document per tag, the tag
    as ``_id``, to a new output collection."""
    docs = read_tag_collection(spark, input_path, fmt)
    write_documents(movie_ids_by_tag(docs, user_below), "tag", output_path, out_fmt)


def tag_movie_pairs(docs: DataFrame) -> DataFrame:
    """Distinct (tag, movie_id) pairs: the deduplicated edge list."""
    return td.tag_movie_rows(docs).distinct()


def tag_movie_id_sets(docs: DataFrame) -> DataFrame:
    """tag -> sorted array of distinct movie ids and its size."""
    return (td.tag_movie_rows(docs).groupBy("tag")
            .agg(F.sort_array(F.collect_set("movie_id")).alias("movie_ids"))
            .withColumn("n_movies", F.size("movie_ids").cast("long")))


def tags_by_movie(docs: DataFrame) -> DataFrame:
    """movie_id -> sorted array of distinct tags and its size."""
    return (td.tag_movie_rows(docs).groupBy("movie_id")
            .agg(F.sort_array(F.collect_set("tag")).alias("tags"))
            .withColumn("n_tags", F.size("tags").cast("long")))


def tag_counts_sorted(docs: DataFrame) -> DataFrame:
    """Distinct documents per tag (movieId not needed), rarest first."""
    parsed = td.parse_tag_docs(docs.select("doc_id", "doc")).where(F.col("tag").isNotNull())
    # Equal doc_ids are exact copies, so distinct (tag, doc_id) counts documents.
    counts = (parsed.select("tag", "doc_id").distinct()
              .groupBy("tag").agg(F.count(F.lit(1)).alias("docs")))
    return with_position(counts, [F.col("docs").asc(), F.col("tag").asc()])


def genre_tag_counts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct movies per (genre, tag): tag pairs join movies whose id, in plain
    digits, equals the pair's movie id text ('11.0' joins nothing)."""
    movies = latest_movies(lines).select(F.col("movieId").cast("string").alias("movie_id"),
                                         F.explode("genre_set").alias("genre"))
    pairs = tag_movie_pairs(docs)
    return (pairs.join(movies, "movie_id")
            .groupBy("genre", "tag").agg(F.count(F.lit(1)).alias("movies")))


def staff_tag_agreement(tags: DataFrame, staff_below: int = EARLY_USER_LIMIT) -> DataFrame:
    """The tag index of the staff (users with an id below ``staff_below``), with the
    number of movies and how many of them another user gave the same tag."""
    given = tags.where(F.col("tag").isNotNull())
    staff = td.tag_movie_rows(tags, user_below=staff_below).distinct()
    others = (given.where(F.col("userId") >= staff_below).select("tag", F.col("movieId").cast("string").alias("movie_id"))
              .distinct().withColumn("_agrees", F.lit(True)))
    return staff.join(others, ["tag", "movie_id"], "left").groupBy("tag").agg(
        F.array_join(F.sort_array(F.collect_list("movie_id")), ", ").alias("movie_ids"),
        F.count(F.lit(1)).alias("n_movies"), F.count("_agrees").alias("agreed"))


def run_staff_tag_agreement(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet",
                            out_fmt: str = "json") -> None:
    """Read a typed tag collection and write one document per staff tag."""
    write_documents(staff_tag_agreement(read_tag_collection(spark, input_path, fmt)), "tag", output_path, out_fmt)


def plain_spelling(tag: Column) -> Column:
    """What all spellings of a tag have in common: no white space around it, one
    space for each inner run of it, lower case. Unicode says what these are."""
    words = F.regexp_replace(F.regexp_replace(tag, r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", " ")
    return F.lower(words)


def merge_tag_spellings(docs: DataFrame) -> DataFrame:
    """One row per tag whatever its case and spacing: ``tag`` (the spelling most
    documents use, the first of equals), all ``spellings``, the number of ``docs``
    and the ``movie_ids``.

    Documents and movies are made distinct per spelling first, so a tag that many
    documents use spreads over its documents."""
    rows = (td.parse_tag_docs(docs.select("doc_id", "doc")).where("tag is not null and movie_id is not null")
            .select("doc_id", "tag", "movie_id").distinct().withColumn("_plain", plain_spelling(F.col("tag"))))
    rows = materialize(rows)
    uses = rows.select("_plain", "tag", "doc_id").distinct().groupBy("_plain", "tag").agg(F.count(F.lit(1)).alias("_uses"))
    spelled = uses.groupBy("_plain").agg(F.min(F.struct(-F.col("_uses"), "tag")).alias("_best"),
                                         F.sort_array(F.collect_list("tag")).alias("spellings"))
    used = rows.select("_plain", "doc_id").distinct().groupBy("_plain").agg(F.count(F.lit(1)).alias("docs"))
    movies = rows.groupBy("_plain").agg(F.sort_array(F.collect_set("movie_id")).alias("movie_ids"))
    return spelled.join(used, "_plain").join(movies, "_plain").select("_best.tag", "spellings", "docs", "movie_ids")


def staff_tag_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff's tags and how many of their movies other users tagged the same. Reads the tables
    of ``data_dir``."""
    return staff_tag_agreement(read_table(spark, data_dir, USER_TAGS))


def merge_tag_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags merged over case and spacing. Reads the tables of ``data_dir``."""
    return merge_tag_spellings(read_table(spark, data_dir, TAG_DOCS))


def movie_ids_by_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tag -> its distinct movie ids, sorted as text and joined by ', '. Reads the tables of ``data_dir``."""
    return movie_ids_by_tag(read_table(spark, data_dir, TAG_DOCS))


def movie_ids_by_tag_early_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index over documents whose userId is a JSON number below 100; the filter runs on the
    source rows before anything else. Reads the tables of ``data_dir``."""
    return movie_ids_by_tag_early_users(read_table(spark, data_dir, TAG_DOCS))


def tag_movie_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (tag, movie_id) pairs: the deduplicated edge list. Reads the tables of ``data_dir``."""
    return tag_movie_pairs(read_table(spark, data_dir, TAG_DOCS))


def tag_movie_id_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tag -> sorted array of distinct movie ids and its size. Reads the tables of ``data_dir``."""
    return tag_movie_id_sets(read_table(spark, data_dir, TAG_DOCS))


def tags_by_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """movie_id -> sorted array of distinct tags and its size. Reads the tables of ``data_dir``."""
    return tags_by_movie(read_table(spark, data_dir, TAG_DOCS))


def tag_counts_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct documents per tag (movieId not needed), rarest first. Reads the tables of ``data_dir``."""
    return tag_counts_sorted(read_table(spark, data_dir, TAG_DOCS))


def genre_tag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies per (genre, tag): tag pairs join movies whose id, in plain digits, equals
    the pair's movie id text ('11.0' joins nothing). Reads the tables of ``data_dir``."""
    return genre_tag_counts(read_table(spark, data_dir, MOVIE_LINES), read_table(spark, data_dir, TAG_DOCS))


# DuckDB statements stating the same results over the raw tables. DuckDB's JSON
# text of a float member is Python-like, so it is normalised to at least one
# fractional digit the same way.

_MEMBER_SQL = """
CASE json_type(doc, '$.{m}')
  WHEN 'VARCHAR' THEN json_extract_string(doc, '$.{m}')
  WHEN 'NULL' THEN NULL
  WHEN 'DOUBLE' THEN CAST(CAST(json_extract(doc, '$.{m}') AS DOUBLE) AS VARCHAR)
  ELSE CAST(json_extract(doc, '$.{m}') AS VARCHAR) END
"""

TAG_ROWS_SQL = f"""
SELECT doc_id, doc, {_MEMBER_SQL.format(m='tag')} AS tag, {_MEMBER_SQL.format(m='movieId')} AS movie_id,
       {_MEMBER_SQL.format(m='userId')} AS user_id
FROM tag_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
"""

TAG_MOVIE_PAIRS_SQL = f"""
SELECT DISTINCT tag, movie_id FROM ({TAG_ROWS_SQL}) WHERE tag IS NOT NULL AND movie_id IS NOT NULL
"""

MOVIE_IDS_BY_TAG_SQL = f"""
SELECT tag, array_to_string(list_sort(list(DISTINCT movie_id)), ', ') AS movie_ids
FROM ({TAG_MOVIE_PAIRS_SQL}) GROUP BY tag
"""

MOVIE_IDS_BY_TAG_EARLY_USERS_SQL = f"""
SELECT tag, array_to_string(list_sort(list(DISTINCT movie_id)), ', ') AS movie_ids
FROM ({TAG_ROWS_SQL})
WHERE tag IS NOT NULL AND movie_id IS NOT NULL
  AND json_type(doc, '$.userId') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(doc, '$.userId') AS DOUBLE) < 100
GROUP BY tag
"""

TAG_MOVIE_ID_SETS_SQL = f"""
SELECT tag, list_sort(list(DISTINCT movie_id)) AS movie_ids, CAST(count(DISTINCT movie_id) AS BIGINT) AS n_movies
FROM ({TAG_MOVIE_PAIRS_SQL}) GROUP BY tag
"""

TAGS_BY_MOVIE_SQL = f"""
SELECT movie_id, list_sort(list(DISTINCT tag)) AS tags, CAST(count(DISTINCT tag) AS BIGINT) AS n_tags
FROM ({TAG_MOVIE_PAIRS_SQL}) GROUP BY movie_id
"""

TAG_COUNTS_SORTED_SQL = f"""
SELECT tag, docs, CAST(row_number() OVER (ORDER BY docs, tag) AS INTEGER) AS pos
FROM (SELECT tag, count(DISTINCT doc_id) AS docs FROM ({TAG_ROWS_SQL}) WHERE tag IS NOT NULL GROUP BY tag)
"""


def _genre_tag_counts_sql() -> str:
    from reelmart.plans.movies import LATEST_MOVIES_SQL
    return f"""
SELECT m.genre, p.tag, count(*) AS movies
FROM ({TAG_MOVIE_PAIRS_SQL}) p
JOIN (SELECT CAST(movieId AS VARCHAR) AS movie_id, unnest(genre_set) AS genre FROM ({LATEST_MOVIES_SQL})) m
  ON p.movie_id = m.movie_id
GROUP BY ALL
"""


GENRE_TAG_COUNTS_SQL = _genre_tag_counts_sql()

STAFF_TAG_AGREEMENT_SQL = """
WITH pairs AS (
  SELECT tag, movieId, bool_or(userId < 100) AS staff, bool_or(userId >= 100) AS others
  FROM user_tags WHERE tag IS NOT NULL GROUP BY ALL)
SELECT tag, string_agg(CAST(movieId AS VARCHAR), ', ' ORDER BY CAST(movieId AS VARCHAR)) AS movie_ids,
       count(*) AS n_movies, count(*) FILTER (WHERE others) AS agreed
FROM pairs WHERE staff GROUP BY tag
"""
