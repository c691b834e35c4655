"""Movie-list jobs: genre counts, the movies table loads and movie-level
reports over the comma-delimited movie lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import last_field, split_drop_trailing
from reelmart.operators.aggregates import count_by_key, with_position
from reelmart.sources import movie_lines as ml
from reelmart.sources.tables import MOVIE_LINES, USER_RATINGS, read_table
from reelmart.sources.text_io import read_lines, write_key_value_text

MOVIES_SCHEMA = "movieId INT, title STRING, genres STRING"
RATINGS_SCHEMA = "userId INT, movieId INT, rating DOUBLE, timestamp BIGINT"


# ---------------------------------------------------------------- genre counts

def genre_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per genre token of every line, repeats kept.

    The genre field is the text after the last comma once trailing commas are
    dropped; lines of commas only are skipped. Tokens are split at ``|`` with
    trailing empty tokens dropped and are otherwise verbatim, so headers,
    titles of lines with an empty genre field and carriage returns count."""
    line = F.col(line_col)
    return (lines.where(~line.rlike("^,+\\z"))
            .select(F.explode(split_drop_trailing(last_field(line, ","), "|")).alias("genre")))


def genre_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences per genre token: genre, count."""
    return count_by_key(genre_tokens(lines.select(line_col), line_col), "genre", "count")


def genre_counts_sorted(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Genre counts with ``pos``, rarest first, ties by genre."""
    return with_position(genre_counts(lines, line_col), [F.col("count").asc(), F.col("genre").asc()])


def run_genre_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count genres of text movie lines and write ``genre<TAB>count`` lines to
    a new folder (fails if it exists)."""
    lines = read_lines(spark, input_path).select(F.col("value").alias("line"))
    write_key_value_text(genre_counts(lines), "genre", "count", output_path)


def run_genre_counts_sorted(spark: SparkSession, input_path: str, output_path: str) -> None:
    """As ``run_genre_counts``, with lines in ascending count order: the sorted
    frame is range-partitioned, so part files in name order are in order."""
    lines = read_lines(spark, input_path).select(F.col("value").alias("line"))
    ranked = genre_counts_sorted(lines)
    write_key_value_text(ranked.orderBy("pos"), "genre", "count", output_path)


def genre_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per genre token: genre, count. Reads the tables of ``data_dir``."""
    return genre_counts(read_table(spark, data_dir, MOVIE_LINES))


def genre_counts_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts with ``pos``, rarest first, ties by genre. Reads the tables of ``data_dir``."""
    return genre_counts_sorted(read_table(spark, data_dir, MOVIE_LINES))


# ------------------------------------------------------------------ table loads

def movies_raw(lines: DataFrame) -> DataFrame:
    """line_id, movieId, title, genres by positional split (no quotes)."""
    return ml.parse_raw(lines.select("line_id", "line"), "line")


def movies_csv(lines: DataFrame) -> DataFrame:
    """line_id, movieId, title, genres by CSV rules."""
    return ml.parse_csv(lines.select("line_id", "line"), "line")


def declare_table(spark: SparkSession, name: str, schema: str, location: str | None = None) -> None:
    """Declare a Parquet table if it is absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{loc}")


def load_overwrite(df: DataFrame, table: str) -> None:
    """Replace the table's whole contents with ``df``; the write commits
    atomically per job, so a rerun after a stop leaves the same rows."""
    df.write.insertInto(table, overwrite=True)


def load_movies_table(spark: SparkSession, lines: DataFrame, table: str = "movies",
                      mode: str = "raw", location: str | None = None) -> DataFrame:
    """Declare ``movies`` over comma-delimited text if absent and reload it by
    overwrite from the lines; the source lines stay in place. Returns the
    loaded rows with line_id."""
    ml.create_delimited_table(spark, table, MOVIES_SCHEMA, ",", location)
    rows = movies_raw(lines) if mode == "raw" else movies_csv(lines)
    load_overwrite(rows.select("movieId", "title", "genres"), table)
    return rows


def load_ratings_table(spark: SparkSession, ratings: DataFrame, table: str = "ratings",
                       location: str | None = None) -> None:
    """Declare ``ratings`` over comma-delimited text if absent and reload it
    with every rating row as delivered (NULLs, repeats and odd values kept)."""
    ml.create_delimited_table(spark, table, RATINGS_SCHEMA, ",", location)
    load_overwrite(ratings.select("userId", "movieId", "rating", "timestamp"), table)


TAGS_SCHEMA = "userId INT, movieId INT, tag STRING, timestamp BIGINT"


def tags_rows(docs: DataFrame) -> DataFrame:
    """Tag documents as typed rows: userId and movieId as INT and timestamp as
    BIGINT when their text is plain digits in range (NULL otherwise), the tag
    as text."""
    from reelmart.functions.text import int_or_null
    from reelmart.sources.tag_docs import parse_tag_docs
    parsed = parse_tag_docs(docs.select("doc"))
    ts = F.col("ts")
    return parsed.select(int_or_null(F.col("user_id")).alias("userId"),
                         int_or_null(F.col("movie_id")).alias("movieId"), "tag",
                         F.when(ts.rlike("^[+-]?[0-9]+\\z"), ts.try_cast("bigint")).alias("timestamp"))


def load_tags_table(spark: SparkSession, docs: DataFrame, table: str = "tags", location: str | None = None) -> None:
    """Declare ``tags`` over comma-delimited text if absent and reload it from
    the tag documents, one row per document."""
    ml.create_delimited_table(spark, table, TAGS_SCHEMA, ",", location)
    load_overwrite(tags_rows(docs), table)


def load_movies_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, movieId, title, genres by positional split (no quotes). Reads the tables of ``data_dir``."""
    return movies_raw(read_table(spark, data_dir, MOVIE_LINES))


def load_movies_csv_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, movieId, title, genres by CSV rules. Reads the tables of ``data_dir``."""
    return movies_csv(read_table(spark, data_dir, MOVIE_LINES))


def load_ratings_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating rows exactly as delivered, as the ratings table load stores them. Reads the tables of ``data_dir``."""
    return read_table(spark, data_dir, USER_RATINGS).select("userId", "movieId", "rating", "timestamp")


# --------------------------------------------------------------- movie reports

def genre_counts_by_year(lines: DataFrame) -> DataFrame:
    """Distinct movies per release year and genre (year from a title ending in
    '(dddd)'; NULL year is its own group)."""
    movies = ml.latest_movies(lines)
    year = F.regexp_extract(F.rtrim(F.col("title")), "\\((\\d{4})\\)\\z", 1)
    return (movies.select("movieId", F.when(year != "", year.cast("int")).alias("year"),
                          F.explode("genre_set").alias("genre"))
            .groupBy("year", "genre").agg(F.count(F.lit(1)).alias("movies")))


def repeated_movie_ids(lines: DataFrame) -> DataFrame:
    """Movie ids on two or more CSV lines, with lines, distinct versions and the
    last line id."""
    parsed = movies_csv(lines).where(F.col("movieId").isNotNull())
    return (parsed.groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(F.struct("title", "genres")).alias("versions"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("lines") >= 2))


def genre_pair_counts(lines: DataFrame) -> DataFrame:
    """Movies per unordered pair of genres they carry together. Pairs come from
    each movie's own genre set (bounded by that one row), never from a join."""
    movies = ml.latest_movies(lines)
    g = F.array_sort(F.col("genre_set"))
    pairs = F.flatten(F.transform(g, lambda a, i: F.transform(
        F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (movies.where(F.size("genre_set") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("movies")))


def genre_counts_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies per release year and genre (year from a title ending in '(dddd)'; NULL year
    is its own group). Reads the tables of ``data_dir``."""
    return genre_counts_by_year(read_table(spark, data_dir, MOVIE_LINES))


def repeated_movie_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on two or more CSV lines, with lines, distinct versions and the last line id.
    Reads the tables of ``data_dir``."""
    return repeated_movie_ids(read_table(spark, data_dir, MOVIE_LINES))


def genre_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per unordered pair of genres they carry together. Reads the tables of ``data_dir``."""
    return genre_pair_counts(read_table(spark, data_dir, MOVIE_LINES))


# DuckDB statements over the raw tables (registered as views under their own
# names) that state the same results; the tests compare the jobs with them.

GENRE_TOKENS_SQL = """
WITH f AS (
  SELECT string_split(rtrim(line, ','), ',')[-1] AS field
  FROM movie_lines WHERE NOT regexp_matches(line, '^,+$')
)
SELECT unnest(CASE WHEN field = '' THEN [''::VARCHAR]
                   WHEN rtrim(field, '|') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(field, '|'), '|') END) AS genre
FROM f
"""

GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS count FROM ({GENRE_TOKENS_SQL}) GROUP BY genre
"""

GENRE_COUNTS_SORTED_SQL = f"""
SELECT genre, count, CAST(row_number() OVER (ORDER BY count, genre) AS INTEGER) AS pos
FROM ({GENRE_COUNTS_SQL})
"""

LOAD_RATINGS_TABLE_SQL = "SELECT userId, movieId, rating, timestamp FROM user_ratings"

_RAW_FIELDS_SQL = """
SELECT line_id, string_split(line, ',') AS f FROM movie_lines
"""

LOAD_MOVIES_TABLE_SQL = f"""
SELECT line_id,
       CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS movieId,
       CASE WHEN len(f) >= 2 AND f[2] <> '\\N' THEN f[2] END AS title,
       CASE WHEN len(f) >= 3 AND f[3] <> '\\N' THEN f[3] END AS genres
FROM ({_RAW_FIELDS_SQL})
"""

_CSV_LINES_SQL = """
SELECT line_id, regexp_replace(line, '\\r$', '') AS l FROM movie_lines
"""

_CSV_FIELDS_SQL = f"""
SELECT line_id,
       regexp_extract_all(l, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
FROM ({_CSV_LINES_SQL})
WHERE l <> '' AND NOT regexp_matches(l, '^,+$') AND l <> 'movieId,title,genres'
"""


def _unquote_sql(x: str) -> str:
    return (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END")


LOAD_MOVIES_CSV_MODE_SQL = f"""
SELECT line_id,
       CASE WHEN regexp_matches({_unquote_sql('f[1]')}, '^[+-]?[0-9]+$')
            THEN TRY_CAST({_unquote_sql('f[1]')} AS INTEGER) END AS movieId,
       CASE WHEN len(f) >= 2 THEN {_unquote_sql('f[2]')} END AS title,
       CASE WHEN len(f) >= 3 THEN {_unquote_sql('f[3]')} END AS genres
FROM ({_CSV_FIELDS_SQL})
"""

# One movie per id from its last line, with its distinct non-empty genres.
LATEST_MOVIES_SQL = f"""
SELECT movieId, arg_max(title, line_id) AS title, arg_max(genres, line_id) AS genres,
       list_distinct(list_filter(string_split(coalesce(arg_max(genres, line_id), ''), '|'), lambda x: x <> '')) AS genre_set
FROM ({LOAD_MOVIES_CSV_MODE_SQL}) WHERE movieId IS NOT NULL GROUP BY movieId
"""

GENRE_COUNTS_BY_YEAR_SQL = f"""
SELECT CASE WHEN regexp_matches(rtrim(title), '\\((\\d{{4}})\\)$')
            THEN CAST(regexp_extract(rtrim(title), '\\((\\d{{4}})\\)$', 1) AS INTEGER) END AS year,
       genre, count(*) AS movies
FROM (SELECT movieId, title, unnest(genre_set) AS genre FROM ({LATEST_MOVIES_SQL}))
GROUP BY ALL
"""

REPEATED_MOVIE_IDS_SQL = f"""
SELECT movieId, count(*) AS lines, count(DISTINCT (title, genres)) AS versions, max(line_id) AS last_line_id
FROM ({LOAD_MOVIES_CSV_MODE_SQL}) WHERE movieId IS NOT NULL
GROUP BY movieId HAVING count(*) >= 2
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH g AS (SELECT movieId, unnest(genre_set) AS genre FROM ({LATEST_MOVIES_SQL}))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.movieId = b.movieId AND a.genre < b.genre
GROUP BY ALL
"""
