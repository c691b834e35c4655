"""Ratings prepared for models: what was known before each rating, and movie
scores that allow for harsh and generous raters.

One movie may hold a third of all ratings, so nothing here gathers all ratings of
a hot movie or user: running sums cut them into stretches of time, and joins that
meet a hot key are split at run time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.plans.ratings import latest_ratings
from reelmart.session import materialize, new_folder
from reelmart.sources.tables import USER_RATINGS, read_table

# Ratings of a movie or user that one task may sum up in order.
STRETCH_ROWS = 1 << 20
# Weight of the squared offsets of users and movies against the squared errors.
SHRINKAGE = 10.0
# Largest error of a score, as a share of the typical size of a rating.
SCORE_ERROR = 1e-5
MAX_STEPS = 200


def _is_finite(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def _stretches(ratings: DataFrame, key: str, size: int) -> DataFrame:
    """Values of ``key`` with more than ``size`` ratings: where their first stretch
    of time begins (``_from``) and how long each is (``_width``), in seconds."""
    n, first, last = F.count(F.lit(1)), F.min("timestamp").cast("double"), F.max("timestamp").cast("double")
    return (ratings.groupBy(key).agg(n.alias("_n"), first.alias("_from"), last.alias("_to")).where(F.col("_n") > size)
            .select(key, "_from", F.greatest((F.col("_to") - F.col("_from")) / F.ceil(F.col("_n") / size), F.lit(1.0)).alias("_width")))


def _in_stretches(rows: DataFrame, key: str, hot: DataFrame, how: str) -> DataFrame:
    """Add ``_part``, the number of each row's stretch; 0 for all rows of other keys."""
    part = F.floor((F.col("timestamp").cast("double") - F.col("_from")) / F.col("_width"))
    return rows.join(F.broadcast(hot), key, how).withColumn("_part", F.coalesce(part, F.lit(0))).drop("_from", "_width")


def with_known_before(rows: DataFrame, ratings: DataFrame, key: str, count: str, mean: str) -> DataFrame:
    """Add the ``count`` and ``mean`` of the distinct ``ratings`` that the row's
    ``key`` had in earlier seconds. ``rows`` are those ratings, possibly repeated,
    with or without further columns; they come out distinct.

    Rows move once, to the task of their key. Only keys with very many ratings are
    spread by time; what their earlier stretches hold is summed up on its own."""
    hot = _stretches(ratings, key, STRETCH_ROWS)
    placed = _in_stretches(rows, key, hot, "left").repartition(key, "_part").distinct()
    earlier = Window.partitionBy(key, "_part").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumns({"_n": F.count(F.lit(1)).over(earlier), "_sum": F.sum("rating").over(earlier)})
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    past = (_in_stretches(ratings.distinct(), key, hot, "inner").groupBy(key, "_part")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
            .select(key, "_part", F.sum("_n").over(before).alias("_past_n"), F.sum("_sum").over(before).alias("_past_sum")))
    n, total = (F.coalesce(c, F.lit(0)) + F.coalesce("_past" + c, F.lit(0)) for c in ("_n", "_sum"))
    return (placed.join(F.broadcast(past), [key, "_part"], "left")
            .select(*rows.columns, n.alias(count), F.when(n > 0, total / n).alias(mean)))


def rating_training_features(ratings: DataFrame) -> DataFrame:
    """Every distinct rating row with the number and mean of the ratings that its
    user and its movie had in earlier seconds, so that no row knows its future.

    Rows without a finite rating or a timestamp are left out."""
    rows = (ratings.select("userId", "movieId", "rating", "timestamp")
            .where(_is_finite("rating") & F.col("timestamp").isNotNull()))
    known = with_known_before(rows, rows, "userId", "user_n", "user_mean")
    known = with_known_before(known, rows, "movieId", "movie_n", "movie_mean")
    return known.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())


def _through_users(pairs: DataFrame, valued: DataFrame, value: Column) -> DataFrame:
    """Per movie the sum, over its raters, of the shrunk mean of ``value`` over all
    that each of them rated. ``valued`` are the ``pairs`` with what ``value`` reads;
    the way back to the movies needs the pairs only."""
    users = valued.groupBy("userId").agg((F.sum(value) / (F.count(F.lit(1)) + SHRINKAGE)).alias("_share"))
    return pairs.join(users, "userId").groupBy("movieId").agg(F.sum("_share").alias("_shares"))


def fair_movie_scores(ratings: DataFrame) -> DataFrame:
    """Per movie the number and mean of its current ratings, and a ``score``: the
    overall mean plus the movie's offset in a model where each rating is that mean
    plus an offset of its user and one of its movie.

    Both kinds of offsets are shrunk, so few ratings move a score less than many.
    A user's best offset follows from those of the movies; this leaves one linear
    system over the movies, solved by conjugate gradients. Each step sends the
    current direction through the ratings once and stores one row per movie. It
    stops when no score can be off by more than ``SCORE_ERROR``."""
    pairs = latest_ratings(ratings).where(_is_finite("rating")).select("userId", "movieId", "rating")
    # Every step reads two columns of them; a user's ratings lie together, so tasks sum them up before they send them.
    path = new_folder(ratings.sparkSession, "current-ratings")
    pairs.repartition("userId").sortWithinPartitions("userId").write.parquet(path)
    pairs = ratings.sparkSession.read.schema(pairs.schema).parquet(path)
    mean, size = pairs.agg(F.avg("rating"), F.sqrt(F.avg(F.col("rating") * F.col("rating")))).first()
    weight = F.col("n_ratings") + SHRINKAGE
    error = F.col("rating") - F.lit(mean)
    state = (pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
                                          F.sum(error).alias("_errors"))
             .join(_through_users(pairs, pairs, error), "movieId")
             .select("movieId", "n_ratings", "mean_rating", F.lit(0.0).alias("offset"),
                     (F.col("_errors") - F.col("_shares")).alias("rest")))
    state = materialize(state.withColumn("step", F.col("rest") / weight))
    for _ in range(MAX_STEPS):
        sent = _through_users(pairs, pairs.join(state.select("movieId", "step"), "movieId"), F.col("step"))
        state = materialize(state.join(sent, "movieId")
                            .withColumn("effect", weight * F.col("step") - F.col("_shares")).drop("_shares"))
        rest, effect = F.col("rest"), F.col("effect")
        s = state.agg(F.sum(F.col("step") * effect).alias("curve"), F.sum(rest * rest / weight).alias("rr"),
                      F.sum(rest * effect / weight).alias("re"), F.sum(effect * effect / weight).alias("ee"),
                      F.sum(rest * rest).alias("rest"), F.sum(rest * effect).alias("cross"),
                      F.sum(effect * effect).alias("effect")).first()
        # The system's smallest eigenvalue is at least the shrinkage, which bounds the error by what is left.
        if not s.curve or s.rest ** 0.5 <= SHRINKAGE * SCORE_ERROR * size:
            break
        length = s.rr / s.curve
        turn = max(0.0, s.rr - 2 * length * s.re + length ** 2 * s.ee) / s.rr
        left = rest - length * effect
        state = state.select("movieId", "n_ratings", "mean_rating", (F.col("offset") + length * F.col("step")).alias("offset"),
                             left.alias("rest"), (left / weight + turn * F.col("step")).alias("step"))
    else:
        raise RuntimeError(f"movie scores didn't settle in {MAX_STEPS} steps")
    return state.select("movieId", "n_ratings", "mean_rating", (F.lit(mean) + F.col("offset")).alias("score"))


def rating_training_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of all ratings. Reads the tables of ``data_dir``."""
    return rating_training_features(read_table(spark, data_dir, USER_RATINGS))


def fair_movie_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of all rated movies. Reads the tables of ``data_dir``."""
    return fair_movie_scores(read_table(spark, data_dir, USER_RATINGS))


# DuckDB statement of the same result over the raw table.
RATING_TRAINING_FEATURES_SQL = """
WITH kept AS (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM user_ratings
              WHERE isfinite(rating) AND "timestamp" IS NOT NULL)
SELECT userId, movieId, rating, "timestamp",
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean
FROM kept
WINDOW u AS (PARTITION BY userId ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
