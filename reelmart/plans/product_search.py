"""Finding products: a ranked word index of the titles, and the keys that failed
lookups probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.lookups import QUERY_BY_CATEGORY, lookup_misses
from reelmart.plans.tags import plain_spelling
from reelmart.sources.tables import CATALOG_ITEMS, LOOKUP_EVENTS, read_table

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How fast repeats of a word stop to count, and how much a long title weakens them.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters, marks and digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def product_search_index(catalog: DataFrame) -> DataFrame:
    """One row per word and item whose title holds it, with the word's
    ``occurrences`` there, the number of ``items`` that hold it, and its ``weight``
    in that title by the BM25 formula. A search adds up the weights of its words."""
    titles = catalog.select("asin", words_of(F.col("title")).alias("_words")).where(F.size("_words") > 0)
    totals = titles.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg(F.size("_words")).alias("length"))).scalar()
    held = (titles.select("asin", F.size("_words").alias("_length"), F.explode("_words").alias("word"))
            .groupBy("word", "asin").agg(F.count(F.lit(1)).alias("occurrences"), F.max("_length").alias("_length")))
    holders = held.groupBy("word").agg(F.count(F.lit(1)).alias("items"))
    rarity = F.log(1 + (totals["n"] - F.col("items") + 0.5) / (F.col("items") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / totals["length"])
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + damping)
    return held.join(holders, "word").select("word", "asin", "occurrences", "items", weight.alias("weight"))


def search(index: DataFrame, text: str, limit: int = 20) -> DataFrame:
    """The ``limit`` best items for the words of ``text``: ``asin`` and ``score``,
    best first, ties by asin. The words reach the scan as a filter, so an index
    stored in their order is read in part."""
    wanted = index.sparkSession.range(1).select(words_of(F.lit(text))).first()[0]
    return (index.where(F.col("word").isin(*wanted)).groupBy("asin").agg(F.sum("weight").alias("score"))
            .orderBy(F.col("score").desc(), "asin").limit(limit))


def lookup_repairs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """What failed lookups probably meant: per function and unknown value the number
    of ``events`` and the catalog keys that are equal to it but for white space, case
    and, in asins, leading zeros (``suggestions``, an empty list if there is none)."""
    by_category = F.col("function_name") == QUERY_BY_CATEGORY
    asked = (lookup_misses(events, catalog).where("reason = 'unknown_key'")
             .groupBy("function_name", "value").agg(F.count(F.lit(1)).alias("events"))
             .withColumn("_category", by_category))
    keys = (catalog.where("category is not null").select(F.col("category").alias("_key"), F.lit(True).alias("_category"))
            .union(catalog.select("asin", F.lit(False))).distinct())

    def plain(key: str) -> Column:
        text = plain_spelling(F.col(key))
        return F.when(F.col("_category"), text).otherwise(F.ltrim(text, F.lit("0"))).alias("_plain")

    matches = (asked.select("function_name", "value", "events", "_category", plain("value"))
               .join(keys.select("_key", "_category", plain("_key")), ["_category", "_plain"], "left"))
    return matches.groupBy("function_name", "value").agg(
        F.first("events").alias("events"), F.sort_array(F.collect_set("_key")).alias("suggestions"))


def product_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index of all titles. Reads the tables of ``data_dir``."""
    return product_search_index(read_table(spark, data_dir, CATALOG_ITEMS))


def lookup_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for all lookups with unknown keys. Reads the tables of ``data_dir``."""
    return lookup_repairs(read_table(spark, data_dir, LOOKUP_EVENTS), read_table(spark, data_dir, CATALOG_ITEMS))


# DuckDB statement of the same result over the raw table.
PRODUCT_SEARCH_INDEX_SQL = r"""
WITH titles AS (SELECT asin, list_transform(regexp_extract_all(title, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w)) AS words
                FROM catalog_items WHERE regexp_matches(title, '[\p{L}\p{M}\p{Nd}]')),
totals AS (SELECT count(*) AS n, avg(len(words)) AS length FROM titles),
held AS (SELECT word, asin, count(*) AS occurrences, any_value(length) AS own
         FROM (SELECT asin, len(words) AS length, unnest(words) AS word FROM titles) GROUP BY word, asin)
SELECT word, asin, occurrences, items,
       ln(1 + (n - items + 0.5) / (items + 0.5)) * 2.2 * occurrences / (occurrences + 1.2 * (0.25 + 0.75 * own / length)) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS items FROM held), totals
"""
