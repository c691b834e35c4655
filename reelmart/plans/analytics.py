"""Analytics over the same tables: bounded-memory sketches, a reproducible
audit sample, graph ranks and components, and three learned models (title
classifier, rating factors, taste clusters) trained with Spark ML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.aggregates import top_k_per_group
from reelmart.session import materialize
from reelmart.operators.graph import bipartite_components, pagerank
from reelmart.plans.catalog import catalog_etl, latest_also_bought
from reelmart.plans.ratings import latest_ratings, user_genre_profile
from reelmart.plans.tags import tag_movie_pairs
from reelmart.sources import tag_docs as td
from reelmart.sources.tables import (CATALOG_ITEMS, MOVIE_LINES, PRODUCT_DUMP, TAG_DOCS, USER_RATINGS,
                                     read_table)

# 2**14 registers give a standard error of 0.8%, so a 5% error bound is about six
# standard deviations.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.01
AUDIT_SAMPLE_PER_MOVIE = 20
AUDIT_SEED = 20240101


# ------------------------------------------------------------------- sketches

def distinct_per_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key`` as a double, from one
    HyperLogLog sketch a key. A sketch is small while it has few values and has a
    fixed size beyond; sketches combine before the shuffle, so a hot key costs no
    more than others."""
    sketch = F.hll_sketch_agg(value, SKETCH_BITS)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def approx_distinct_taggers_per_tag(docs: DataFrame) -> DataFrame:
    """Distinct users (userId text) per tag, within 5% and in bounded memory."""
    parsed = td.parse_tag_docs(docs.select("doc")).where(F.col("tag").isNotNull() & F.col("user_id").isNotNull())
    return distinct_per_key(parsed, "tag", "user_id", "approx_users")


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct users per movie, within 5% and in bounded memory even for the
    hot movie."""
    return distinct_per_key(ratings, "movieId", "userId", "approx_users")


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Approximate quartiles per movie (rank error at most n/1000) and exact n."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("movieId", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def approx_top_tags(docs: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tags used by at least ``share`` of the tag documents (every row counted).

    Counts combine map-side per tag, so one pass with memory per distinct tag
    per task; the threshold is a scalar subquery over the counts themselves
    (Spark reuses their shuffle), and the reported counts are exact."""
    tags = td.parse_tag_docs(docs.select("doc")).where(F.col("tag").isNotNull()).select("tag")
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("approx_docs"))
    total = counts.select(F.sum("approx_docs")).scalar()
    return counts.where(F.col("approx_docs") >= F.lit(share) * total)


# ------------------------------------------------------------------- sampling

def sampled_rating_audit(ratings: DataFrame, per_movie: int = AUDIT_SAMPLE_PER_MOVIE,
                         seed: int = AUDIT_SEED) -> DataFrame:
    """A reproducible sample of up to ``per_movie`` rating rows per movie.

    Each row gets a hash of its values and the seed; a movie's sample is its
    rows with the smallest hashes (a uniform sample without replacement; exact
    repeated rows share a hash and are kept or dropped together, then told
    apart by position). The top-k per movie is cut map-side first, so the hot
    movie sends at most ``per_movie`` rows per task to its reducer. Columns:
    movieId, sample_pos, userId, rating, timestamp, movie_rows."""
    h = F.xxhash64(F.lit(seed), "userId", "movieId", "rating", "timestamp")
    keyed = ratings.withColumn("_h", h)
    sample = top_k_per_group(keyed, ["movieId"], [F.col("_h").asc(), F.col("userId").asc(),
                                                   F.col("timestamp").asc_nulls_first(),
                                                   F.col("rating").asc_nulls_first()],
                             per_movie, "sample_pos")
    sizes = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("movie_rows"))
    return (sample.join(sizes, "movieId")
            .select("movieId", F.col("sample_pos").cast("int"), "userId", "rating", "timestamp", "movie_rows"))


# ---------------------------------------------------------------------- graphs

def also_bought_rank(dump: DataFrame, damping: float = 0.85) -> DataFrame:
    """Damped random-surfer rank over the also-bought graph of the dump."""
    latest = materialize(latest_also_bought(dump))
    edges = latest.select(F.col("asin").alias("src"), F.explode("links").alias("dst"))
    nodes = (latest.select(F.col("asin").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    ranks = pagerank(edges, nodes, damping)
    return ranks.select(F.col("node").alias("asin"), "rank")


def tag_linked_movie_groups(docs: DataFrame) -> DataFrame:
    """Connected components of movies linked by a common tag, labelled by the
    smallest movie id text, with their sizes."""
    labels = bipartite_components(tag_movie_pairs(docs), "movie_id", "tag")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("movie_id", F.col("label").alias("group_id"), "group_size"))


# ---------------------------------------------------------------------- models

def category_from_title(catalog: DataFrame, dump: DataFrame) -> DataFrame:
    """Learn category from title words on the catalog (multinomial naive Bayes
    over hashed term counts, one pass of aggregation to train) and predict it
    for every converted dump product."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer

    train = catalog.where(F.col("category").isNotNull() & F.col("title").isNotNull()).select("title", "category")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1),
    ])
    model = pipeline.fit(indexer.transform(train))
    score = catalog_etl(dump).select("asin", F.coalesce(F.col("title"), F.lit("")).alias("title"))
    labels = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return labels.transform(model.transform(score)).select("asin", "predicted")


BIAS_REG = 25.0


def rating_factor_model(ratings: DataFrame, rank: int = 10, holdout_share: float = 0.1, seed: int = 7) -> DataFrame:
    """Latent user and movie factors learned from current ratings on the
    0.5-5 scale, evaluated on held-out user-movie pairs.

    The prediction is the baseline (global mean plus regularised movie and
    user offsets, each one aggregation) plus a dot product of factors fitted by
    alternating least squares to what the baseline leaves over. The split is
    a hash of the pair, so it is reproducible and a pair is never on both
    sides. Returns the held-out pairs with the true and predicted rating; a
    user or movie unseen in training gets offset 0 and no factor term."""
    from pyspark.ml.recommendation import ALS
    current = latest_ratings(ratings).where(F.col("rating").between(0.5, 5.0))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "userId", "movieId"), F.lit(1000))
    split = materialize(current.withColumn("_test", bucket < int(holdout_share * 1000)))
    train = split.where(~F.col("_test")).select("userId", "movieId", "rating")
    test = split.where(F.col("_test")).select("userId", "movieId", "rating")
    mu = train.select(F.avg("rating")).scalar()
    movie_bias = (train.groupBy("movieId")
                  .agg((F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + BIAS_REG)).alias("_bm")))
    with_m = train.join(movie_bias, "movieId")
    user_bias = (with_m.groupBy("userId")
                 .agg((F.sum(F.col("rating") - mu - F.col("_bm")) / (F.count(F.lit(1)) + BIAS_REG)).alias("_bu")))
    residual = (with_m.join(user_bias, "userId")
                .select("userId", "movieId", (F.col("rating") - mu - F.col("_bm") - F.col("_bu")).alias("_res")))
    als = ALS(rank=rank, maxIter=10, regParam=0.5, userCol="userId", itemCol="movieId", ratingCol="_res",
              coldStartStrategy="nan", seed=seed)
    model = als.fit(residual)
    scored = model.transform(test.join(movie_bias, "movieId", "left").join(user_bias, "userId", "left"))
    factor = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    predicted = mu + F.coalesce(F.col("_bm"), F.lit(0.0)) + F.coalesce(F.col("_bu"), F.lit(0.0)) + factor
    return scored.select("userId", "movieId", "rating", predicted.cast("double").alias("predicted"))


def user_taste_clusters(ratings: DataFrame, lines: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Cluster users by their genre-share profiles with k-means.

    Profiles come from the per-user genre counts (at most one row per user and
    genre), indexed over the genre vocabulary and assembled into dense vectors
    inside Spark. Returns userId, cluster, n_genres and top_genre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    profile = user_genre_profile(ratings, lines)
    indexer = StringIndexer(inputCol="genre", outputCol="gidx").fit(profile.select("genre").distinct())
    size = len(indexer.labels)
    indexed = indexer.transform(profile)
    per_user = indexed.groupBy("userId").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("gidx").cast("int"), F.col("share")))).alias("_m"),
        F.min(F.struct(-F.col("n_ratings"), "genre"))["genre"].alias("top_genre"),
        F.count(F.lit(1)).alias("n_genres"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    vectors = per_user.select("userId", "top_genre", "n_genres", array_to_vector(dense).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("userId", F.col("cluster").cast("int"), "n_genres", "top_genre")


# ------------------------------------------------------------------ job wrappers

def approx_distinct_taggers_per_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users (userId text) per tag, within 5% and in bounded memory. Reads the tables of
    ``data_dir``."""
    return approx_distinct_taggers_per_tag(read_table(spark, data_dir, TAG_DOCS))


def approx_distinct_raters_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per movie, within 5% and in bounded memory even for the hot movie. Reads the
    tables of ``data_dir``."""
    return approx_distinct_raters_per_movie(read_table(spark, data_dir, USER_RATINGS))


def approx_rating_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per movie (rank error at most n/1000) and exact n. Reads the tables of
    ``data_dir``."""
    return approx_rating_quantiles(read_table(spark, data_dir, USER_RATINGS))


def approx_top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags used by at least ``share`` of the tag documents (every row counted). Reads the tables
    of ``data_dir``."""
    return approx_top_tags(read_table(spark, data_dir, TAG_DOCS))


def sampled_rating_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of up to ``per_movie`` rating rows per movie. Reads the tables of
    ``data_dir``."""
    return sampled_rating_audit(read_table(spark, data_dir, USER_RATINGS))


def also_bought_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped random-surfer rank over the also-bought graph of the dump. Reads the tables of ``data_dir``."""
    return also_bought_rank(read_table(spark, data_dir, PRODUCT_DUMP))


def tag_linked_movie_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of movies linked by a common tag, labelled by the smallest movie id
    text, with their sizes. Reads the tables of ``data_dir``."""
    return tag_linked_movie_groups(read_table(spark, data_dir, TAG_DOCS))


def category_from_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn category from title words on the catalog (multinomial naive Bayes over hashed term
    counts, one pass of aggregation to train) and predict it for every converted dump product.
    Reads the tables of ``data_dir``."""
    return category_from_title(read_table(spark, data_dir, CATALOG_ITEMS), read_table(spark, data_dir, PRODUCT_DUMP))


def rating_factor_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent user and movie factors learned from current ratings on the 0.5-5 scale, evaluated on
    held-out user-movie pairs. Reads the tables of ``data_dir``."""
    return rating_factor_model(read_table(spark, data_dir, USER_RATINGS))


def user_taste_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by their genre-share profiles with k-means. Reads the tables of ``data_dir``."""
    return user_taste_clusters(read_table(spark, data_dir, USER_RATINGS), read_table(spark, data_dir, MOVIE_LINES))


# DuckDB statements stating the same results over the raw tables.

APPROX_DISTINCT_RATERS_PER_MOVIE_SQL = """
SELECT movieId, CAST(count(DISTINCT userId) AS DOUBLE) AS approx_users FROM user_ratings GROUP BY movieId
"""


def _tag_sql(sql: str) -> str:
    from reelmart.plans.tags import TAG_ROWS_SQL
    return sql.replace("{TAG_ROWS}", f"({TAG_ROWS_SQL})")


APPROX_DISTINCT_TAGGERS_PER_TAG_SQL = _tag_sql("""
SELECT tag, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_users FROM {TAG_ROWS}
WHERE tag IS NOT NULL AND user_id IS NOT NULL GROUP BY tag
""")

APPROX_TOP_TAGS_SQL = _tag_sql("""
WITH t AS (SELECT tag FROM {TAG_ROWS} WHERE tag IS NOT NULL)
SELECT tag, count(*) AS approx_docs FROM t GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM t)
""")

# Reachability closure over movies sharing a tag: fine as a statement of the
# result on small tables, though the job itself never forms movie pairs.
TAG_LINKED_MOVIE_GROUPS_SQL = _tag_sql("""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT tag, movie_id FROM {TAG_ROWS} WHERE tag IS NOT NULL AND movie_id IS NOT NULL),
adj AS (SELECT DISTINCT a.movie_id AS x, b.movie_id AS y FROM pairs a JOIN pairs b ON a.tag = b.tag),
reach(x, y) AS (SELECT x, y FROM adj UNION SELECT r.x, a.y FROM reach r JOIN adj a ON r.y = a.x)
SELECT x AS movie_id, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x
""")
