"""Rating jobs: current ratings, per-movie, per-genre and per-user summaries,
referential checks and data-quality reports over the rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.plans.movies import declare_table, load_overwrite
from reelmart.sources.documents import write_documents
from reelmart.sources.movie_lines import latest_movies
from reelmart.sources.tables import MOVIE_LINES, USER_RATINGS, USER_TAGS, read_table


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (userId, movieId): among rows with a rating and a
    timestamp, the one with the largest timestamp, then the largest rating.

    One aggregate takes the largest (timestamp, rating) of each pair. It sorts,
    so a task holds its rows once, and can spill them, instead of keeping hash
    tables of pairs that hardly ever repeat. Rows of a pair are combined before
    they are sent on, and the hot movie spreads over many pairs."""
    valid = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    return (valid.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("_last"))
            .select("userId", "movieId", F.col("_last.rating").alias("rating"), F.col("_last.timestamp").alias("timestamp")))


def movie_rating_summary(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per rated movie: current ratings, their mean and the title if listed.
    Ratings are reduced to one row per movie before the join."""
    per_movie = (latest_ratings(ratings).groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    movies = latest_movies(lines).select("movieId", "title")
    return (per_movie.join(movies, "movieId", "left")
            .select("movieId", "title", "n_ratings", "mean_rating"))


def genre_rating_summary(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per genre: current ratings of its movies and their mean. Ratings are
    summed per movie first, so the join and the genre explode see one row per
    movie, not one per rating."""
    per_movie = (latest_ratings(ratings).groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    movies = latest_movies(lines).select("movieId", F.explode("genre_set").alias("genre"))
    return (per_movie.join(movies, "movieId")
            .groupBy("genre")
            .agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")))


def user_genre_profile(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (userId, genre): the user's current ratings of movies with that
    genre and their share of all the user's ratings of listed movies."""
    movies = latest_movies(lines).select("movieId", "genre_set")
    rated = latest_ratings(ratings).select("userId", "movieId").join(movies, "movieId")
    totals = rated.groupBy("userId").agg(F.count(F.lit(1)).alias("_total"))
    per_genre = (rated.select("userId", F.explode("genre_set").alias("genre"))
                 .groupBy("userId", "genre").agg(F.count(F.lit(1)).alias("n_ratings")))
    return (per_genre.join(totals, "userId")
            .select("userId", "genre", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share")))


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per user: all rows, distinct movies, first and last non-NULL timestamp."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("movieId").alias("distinct_movies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def unrated_movies(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed movies that no rating row mentions (NULL ratings count). The
    rated ids are deduplicated map-side first, so the hot movie sends one row
    per task to the anti join instead of all its ratings."""
    movies = latest_movies(lines).select("movieId", "title")
    return movies.join(ratings.select("movieId").distinct(), "movieId", "left_anti")


def orphan_ratings(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Rating rows whose movie is not listed, counted per movie id. Rows are
    reduced per movie before the anti join against the movie list."""
    per_movie = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("userId").alias("users"))
    movies = latest_movies(lines).select("movieId")
    return per_movie.join(movies, "movieId", "left_anti")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL its own group) and their share."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.select("rating", "rows", (F.col("rows") / total).alias("share"))


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical values (NULL equals NULL)."""
    return (ratings.groupBy("userId", "movieId", "rating", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def staff_movie_reviews(tags: DataFrame, ratings: DataFrame, before_user: int = 100) -> DataFrame:
    """What the users with an id below ``before_user`` say of each movie: their
    tags, current ratings and number. Both tables are typed, so the condition on
    ``userId`` reaches their scans."""
    early = F.col("userId") < before_user
    tagged = tags.where(early & F.col("tag").isNotNull()).select(F.col("movieId").cast("long"), "userId", "tag")
    rated = latest_ratings(ratings.where(early)).select(F.col("movieId").cast("long"), "userId", "rating")
    return (tagged.unionByName(rated, allowMissingColumns=True).groupBy("movieId")
            .agg(F.sort_array(F.collect_set("tag")).alias("tags"), F.count("rating").alias("n_ratings"),
                 F.avg("rating").alias("mean_rating"), F.count_distinct("userId").alias("n_users")))


def movie_documents(lines: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One document per listed movie: title, genres, current ratings and tags.
    Ratings and tags shrink to one row a movie before they are joined."""
    rated = latest_ratings(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    tagged = tags.where(F.col("tag").isNotNull()).groupBy("movieId").agg(
        F.sort_array(F.collect_set("tag")).alias("tags"), F.count_distinct("userId").alias("n_taggers"))
    movies = latest_movies(lines).select("movieId", "title", F.sort_array("genre_set").alias("genres"))
    none = F.array().cast("array<string>")
    return (movies.join(rated, "movieId", "left").join(tagged, "movieId", "left")
            .select(movies["movieId"], "title", "genres", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    "mean_rating", F.coalesce("tags", none).alias("tags"),
                    F.coalesce("n_taggers", F.lit(0)).alias("n_taggers")))


def run_movie_documents(spark: SparkSession, data_dir: str, target: str, fmt: str = "json",
                        tables: tuple[str, str, str] = ("movie_lines", "ratings", "tags")) -> None:
    """Declare the three movie ``tables`` if absent, reload each by overwrite from
    ``data_dir``, and write one document per movie to a new collection, the
    movieId as ``_id``."""
    for source, table in zip((MOVIE_LINES, USER_RATINGS, USER_TAGS), tables):
        rows = read_table(spark, data_dir, source)
        declare_table(spark, table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema))
        load_overwrite(rows, table)
    write_documents(movie_documents(*map(spark.table, tables)), "movieId", target, fmt)


def movie_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per listed movie. Reads the tables of ``data_dir``."""
    return movie_documents(*(read_table(spark, data_dir, t) for t in (MOVIE_LINES, USER_RATINGS, USER_TAGS)))


LAST_SECOND = 253402300799  # of the year 9999


def rater_retention_by_month(ratings: DataFrame) -> DataFrame:
    """Of the users who first rated in a month, how many rated in each later one.

    Months are UTC calendar months; rows without a known time don't count. Rows
    shrink to one for each user and month before a user's first month is found."""
    known = ratings.where(F.col("timestamp").between(1, LAST_SECOND) & F.col("userId").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    active = known.select("userId", F.trunc(day, "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("userId"))
    later = F.months_between("month", "cohort").cast("int")
    counts = (active.withColumn("cohort", cohort).groupBy("cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("users")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("users") / F.col("cohort_size"))


def staff_movie_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags and ratings of the early users per movie. Reads the tables of ``data_dir``."""
    return staff_movie_reviews(read_table(spark, data_dir, USER_TAGS), read_table(spark, data_dir, USER_RATINGS))


def rater_retention_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of raters. Reads the tables of ``data_dir``."""
    return rater_retention_by_month(read_table(spark, data_dir, USER_RATINGS))


def latest_rating_per_user_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (userId, movieId): among rows with a rating and a timestamp, the one with
    the largest timestamp, then the largest rating. Reads the tables of ``data_dir``."""
    return latest_ratings(read_table(spark, data_dir, USER_RATINGS))


def movie_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: current ratings, their mean and the title if listed. Reads the tables of
    ``data_dir``."""
    return movie_rating_summary(read_table(spark, data_dir, USER_RATINGS), read_table(spark, data_dir, MOVIE_LINES))


def genre_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: current ratings of its movies and their mean. Reads the tables of ``data_dir``."""
    return genre_rating_summary(read_table(spark, data_dir, USER_RATINGS), read_table(spark, data_dir, MOVIE_LINES))


def user_genre_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (userId, genre): the user's current ratings of movies with that genre and their share of
    all the user's ratings of listed movies. Reads the tables of ``data_dir``."""
    return user_genre_profile(read_table(spark, data_dir, USER_RATINGS), read_table(spark, data_dir, MOVIE_LINES))


def user_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: all rows, distinct movies, first and last non-NULL timestamp. Reads the tables of
    ``data_dir``."""
    return user_rating_counts(read_table(spark, data_dir, USER_RATINGS))


def unrated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed movies that no rating row mentions (NULL ratings count). Reads the tables of ``data_dir``."""
    return unrated_movies(read_table(spark, data_dir, USER_RATINGS), read_table(spark, data_dir, MOVIE_LINES))


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows whose movie is not listed, counted per movie id. Reads the tables of ``data_dir``."""
    return orphan_ratings(read_table(spark, data_dir, USER_RATINGS), read_table(spark, data_dir, MOVIE_LINES))


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct rating value (NULL its own group) and their share. Reads the tables of
    ``data_dir``."""
    return rating_histogram(read_table(spark, data_dir, USER_RATINGS))


def duplicate_rating_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once with identical values (NULL equals NULL). Reads the tables of
    ``data_dir``."""
    return duplicate_rating_rows(read_table(spark, data_dir, USER_RATINGS))


# DuckDB statements stating the same results over the raw tables.

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp
FROM user_ratings WHERE rating IS NOT NULL AND timestamp IS NOT NULL
GROUP BY userId, movieId
"""


def _with_movies(sql: str) -> str:
    from reelmart.plans.movies import LATEST_MOVIES_SQL
    return sql.replace("{MOVIES}", f"({LATEST_MOVIES_SQL})").replace("{LATEST}", f"({LATEST_RATING_PER_USER_MOVIE_SQL})")


MOVIE_RATING_SUMMARY_SQL = _with_movies("""
SELECT r.movieId, m.title, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM {LATEST} r LEFT JOIN {MOVIES} m USING (movieId) GROUP BY r.movieId, m.title
""")

GENRE_RATING_SUMMARY_SQL = _with_movies("""
SELECT g.genre, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM {LATEST} r JOIN (SELECT movieId, unnest(genre_set) AS genre FROM {MOVIES}) g USING (movieId)
GROUP BY g.genre
""")

USER_GENRE_PROFILE_SQL = _with_movies("""
WITH r AS (SELECT r.userId, m.genre_set FROM {LATEST} r JOIN {MOVIES} m USING (movieId)),
t AS (SELECT userId, count(*) AS total FROM r GROUP BY userId)
SELECT g.userId, g.genre, count(*) AS n_ratings, count(*) / any_value(t.total) AS share
FROM (SELECT userId, unnest(genre_set) AS genre FROM r) g JOIN t USING (userId)
GROUP BY g.userId, g.genre
""")

USER_RATING_COUNTS_SQL = """
SELECT userId, count(*) AS rows, count(DISTINCT movieId) AS distinct_movies,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM user_ratings GROUP BY userId
"""

UNRATED_MOVIES_SQL = _with_movies("""
SELECT movieId, title FROM {MOVIES} m
WHERE NOT EXISTS (SELECT 1 FROM user_ratings r WHERE r.movieId = m.movieId)
""")

ORPHAN_RATINGS_SQL = _with_movies("""
SELECT movieId, count(*) AS rows, count(DISTINCT userId) AS users FROM user_ratings r
WHERE NOT EXISTS (SELECT 1 FROM {MOVIES} m WHERE m.movieId = r.movieId)
GROUP BY movieId
""")

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rows, count(*) / (SELECT count(*) FROM user_ratings) AS share
FROM user_ratings GROUP BY rating
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS copies
FROM user_ratings GROUP BY ALL HAVING count(*) >= 2
"""

STAFF_MOVIE_REVIEWS_SQL = f"""
WITH said AS (
  SELECT movieId, userId, tag, NULL::DOUBLE AS rating FROM user_tags WHERE userId < 100 AND tag IS NOT NULL
  UNION ALL
  SELECT movieId, userId, NULL, rating FROM ({LATEST_RATING_PER_USER_MOVIE_SQL}) WHERE userId < 100)
SELECT movieId, coalesce(list_sort(list(DISTINCT tag) FILTER (tag IS NOT NULL)), []) AS tags,
       count(rating) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT userId) AS n_users
FROM said GROUP BY movieId
"""

MOVIE_DOCUMENTS_SQL = _with_movies("""
SELECT m.movieId, m.title, list_sort(m.genre_set) AS genres, coalesce(n_ratings, 0) AS n_ratings, mean_rating,
       coalesce(tags, []) AS tags, coalesce(n_taggers, 0) AS n_taggers
FROM {MOVIES} m
LEFT JOIN (SELECT movieId, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {LATEST} GROUP BY movieId) USING (movieId)
LEFT JOIN (SELECT movieId, list_sort(list(DISTINCT tag)) AS tags, count(DISTINCT userId) AS n_taggers
           FROM user_tags WHERE tag IS NOT NULL GROUP BY movieId) USING (movieId)
""")

RATER_RETENTION_BY_MONTH_SQL = """
WITH active AS (
  SELECT DISTINCT userId, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month
  FROM user_ratings WHERE timestamp BETWEEN 1 AND 253402300799 AND userId IS NOT NULL),
firsts AS (SELECT userId, min(month) AS cohort FROM active GROUP BY userId),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS users, cohort_size,
       count(*) / cohort_size AS share
FROM active JOIN firsts USING (userId) JOIN sizes USING (cohort) GROUP BY cohort, months_later, cohort_size
"""
