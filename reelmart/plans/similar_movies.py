"""Movies with similar tag sets, by MinHash signatures.

Each movie is known by the smallest hash of its tags under many hash functions;
the share of equal ones estimates the overlap of two sets. Movies with equal
signatures form a class. Classes that agree on a band of the signature may be
similar. A common tag puts very many into one bucket, so buckets are ordered by
signature and each class meets only the few that follow it, in every band anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.aggregates import top_k_per_group, with_position
from reelmart.session import materialize
from reelmart.sources.tables import USER_TAGS, read_table

HASHES, BAND = 128, 4
NEXT = 8  # classes that each one meets in a bucket
SIMILAR = 5


def tag_signatures(tags: DataFrame) -> DataFrame:
    """``movieId`` and ``signature``, the smallest hash of the movie's tags under
    each hash function. Minima combine before the shuffle, whatever a movie's
    number of tags."""
    hashes = [F.min(F.xxhash64("tag", F.lit(i))).alias(f"h{i}") for i in range(HASHES)]
    smallest = tags.where("tag is not null").groupBy(F.col("movieId").cast("long")).agg(*hashes)
    return smallest.toDF("movieId", *smallest.columns[1:]).select("movieId", F.array(*smallest.columns[1:]).alias("signature"))


def similar_classes(classes: DataFrame) -> DataFrame:
    """Pairs of classes (``class``, ``signature``) that meet in a bucket, both ways
    round, with the estimated overlap ``est``."""
    bands = [F.struct(F.lit(i).alias("band"), F.xxhash64(F.slice("signature", i * BAND + 1, BAND)).alias("bucket"))
             for i in range(HASHES // BAND)]
    # What follows the band breaks ties in a bucket by likeness too.
    rest = F.slice(F.concat("signature", "signature"), F.col("band") * BAND + BAND + 1, F.lit(BAND))
    members = classes.select("class", "signature", F.inline(F.array(*bands))).select("class", "band", "bucket", rest.alias("rest"))
    placed = with_position(members, [F.col(c) for c in ("band", "bucket", "rest", "class")], "at", "long")
    ahead = placed.select("band", "bucket", F.col("class").alias("other"),
                          F.explode(F.array(*[F.col("at") - F.lit(n) for n in range(1, NEXT + 1)])).alias("at"))
    pairs = placed.join(ahead, ["at", "band", "bucket"]).select(
        F.least("class", "other").alias("class"), F.greatest("class", "other").alias("other")).distinct()
    other = classes.select(F.col("class").alias("other"), F.col("signature").alias("_other"))
    equal = F.aggregate(F.zip_with("signature", "_other", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    found = pairs.join(classes, "class").join(other, "other").select("class", "other", (equal / HASHES).alias("est"))
    return found.union(found.select("other", "class", "est"))


def similar_movies_by_tags_minhash(tags: DataFrame) -> DataFrame:
    """Up to five movies with similar tag sets for each tagged movie: ``movieId``,
    ``pos`` from 1, ``other_id`` and ``est_jaccard``, the estimated share of their
    tags that both have.

    Of movies with equal tags a few stand for all, so a set that very many share
    costs each of them no more than any other."""
    signed = tag_signatures(tags)
    grouped = signed.groupBy("signature").agg(F.min("movieId").alias("class"))
    movies = materialize(signed.join(grouped, "signature").select("movieId", "class", "signature"))
    classes = movies.where(F.col("movieId") == F.col("class")).select("class", "signature")
    examples = top_k_per_group(movies.select("class", "movieId"), ["class"], [F.col("movieId")], SIMILAR + 1, "_n").select(
        F.col("class").alias("other"), F.col("movieId").alias("other_id"))
    near = similar_classes(classes).union(classes.select("class", F.col("class").alias("other"), F.lit(1.0)))
    likest = [F.col("est").desc(), F.col("other_id")]
    # One more than needed, since a movie may be among its own class's examples.
    offered = top_k_per_group(
        top_k_per_group(near, ["class"], [F.col("est").desc(), F.col("other")], SIMILAR + 1, "_n").join(examples, "other"),
        ["class"], likest, SIMILAR + 1, "_m").select("class", "other_id", "est")
    found = movies.select("movieId", "class").join(offered, "class").where(F.col("movieId") != F.col("other_id"))
    return top_k_per_group(found, ["movieId"], likest, SIMILAR).select(
        "movieId", F.col("pos").cast("int"), "other_id", F.col("est").alias("est_jaccard"))


def similar_movies_by_tags_minhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five movies with similar tags for each tagged movie. Reads the tables of ``data_dir``."""
    return similar_movies_by_tags_minhash(read_table(spark, data_dir, USER_TAGS))
