"""Catalog jobs: convert the product dump into a clean catalog, quarantine what
cannot be used, export the catalog as type-tagged put batches and read them
back, and the catalog reports and index."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.aggregates import top_k_per_group, with_position
from reelmart.operators.keyed import range_condition, upsert
from reelmart.session import scratch_path
from reelmart.sources import product_dump as pd_src
from reelmart.sources import typed_items as ti
from reelmart.sources.tables import CATALOG_ITEMS, PRODUCT_DUMP, read_table

CATALOG_COLUMNS = ["asin", "category", "price", "title", "imUrl"]
STRING_ATTRIBUTES = ["asin", "category", "title", "imUrl"]
NUMBER_ATTRIBUTES = ["price"]
SHOP_TABLE = "shop-electronics"
BATCH_SIZE = 25
FIRST_BATCH_SCAN_CAP = 20_000
# Folders of a written category-price index: its items, and the first and last entry of each file.
INDEX_FILES, INDEX_RANGES = "items", "ranges"


# -------------------------------------------------------------- dump conversion

def catalog_etl(dump: DataFrame) -> DataFrame:
    """The clean catalog: one row per asin among complete records, from its
    complete line with the largest line_no, which ``line_no`` reports."""
    ok = pd_src.classify_dump(dump).where(F.col("reason").isNull())
    best = F.max_by(F.struct(*CATALOG_COLUMNS[1:]), F.col("line_no"))
    return (ok.groupBy("asin").agg(best.alias("_b"), F.max("line_no").alias("line_no"))
            .select("asin", *[F.col(f"_b.{c}").alias(c) for c in CATALOG_COLUMNS[1:]], "line_no"))


def catalog_etl_rejects(dump: DataFrame) -> DataFrame:
    """Lines the conversion cannot use, with the first reason and the text."""
    return (pd_src.classify_dump(dump).where(F.col("reason").isNotNull())
            .select("line_no", "reason", "line"))


def catalog_etl_first_batch(dump: DataFrame, n: int = BATCH_SIZE, scan_cap: int = FIRST_BATCH_SCAN_CAP) -> DataFrame:
    """The first ``n`` complete records among the first ``scan_cap`` lines in
    line_no order; rejected lines count toward the cap. Both limits are the
    feature here: a top-``scan_cap`` by line_no (kept per task, then merged),
    then a top-``n`` of the accepted ones."""
    head = dump.select("line_no", "line").orderBy("line_no").limit(scan_cap)
    ok = pd_src.classify_dump(head).where(F.col("reason").isNull())
    first = ok.orderBy("line_no").limit(n)
    return first.select(*CATALOG_COLUMNS,
                        F.row_number().over(_line_order()).cast("int").alias("pos"), "line_no")


def _line_order():
    from pyspark.sql import Window
    # At most n rows reach this window, so one task is enough.
    return Window.orderBy("line_no")


def dump_duplicate_asins(dump: DataFrame) -> DataFrame:
    """Asins on two or more parsable lines: lines, distinct texts, first and
    last line_no."""
    recs = pd_src.parsable_records(dump)
    return (recs.groupBy("asin").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line").alias("distinct_texts"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"))
        .where(F.col("lines") >= 2))


def latest_also_bought(dump: DataFrame) -> DataFrame:
    """(asin, links) from each asin's parsable record with the largest line_no:
    the distinct strings of its also-bought list other than itself. The list
    is extracted before the shuffle, so only asins and links move."""
    recs = pd_src.parsable_records(dump)
    items = F.try_variant_get(F.col("rec"), "$.related.also_bought", "array<variant>")
    # Only string entries name products; numbers or nested values do not.
    strings = F.transform(F.filter(items, lambda v: F.schema_of_variant(v) == "STRING"),
                          lambda v: F.variant_get(v, "$", "string"))
    slim = recs.select("asin", "line_no", F.coalesce(strings, F.array().cast("array<string>")).alias("_l"))
    latest = slim.groupBy("asin").agg(F.max_by("_l", "line_no").alias("_l"))
    return latest.select("asin", F.array_distinct(F.filter("_l", lambda x: x.isNotNull() & (x != F.col("asin"))))
                         .alias("links"))


def also_bought_edges(dump: DataFrame) -> DataFrame:
    """(src, dst): from each asin's latest parsable record to every distinct
    asin in its also-bought list other than itself."""
    return latest_also_bought(dump).select(F.col("asin").alias("src"), F.explode("links").alias("dst"))


def also_bought_in_degree(dump: DataFrame) -> DataFrame:
    """Per listed asin: how many distinct asins list it."""
    return also_bought_edges(dump).groupBy(F.col("dst").alias("asin")).agg(F.count(F.lit(1)).alias("sources"))


def refresh_catalog_from_dump(dump: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply the converted dump onto the catalog as whole-item puts: converted
    asins take the dump's values (source 'dump'), the rest stay ('catalog')."""
    converted = catalog_etl(dump).select(*CATALOG_COLUMNS).withColumn("source", F.lit("dump"))
    base = catalog.select(*CATALOG_COLUMNS).withColumn("source", F.lit("catalog"))
    return upsert(base, converted, ["asin"])


def run_catalog_etl(spark: SparkSession, dump_path, catalog_out: str, rejects_out: str, batches_out: str) -> None:
    """The conversion as a pipeline: read gzip dump lines, write the clean
    catalog, the quarantined lines with reasons, and the catalog as put batches
    (one JSON batch per line) to new folders."""
    dump = pd_src.read_dump_lines(spark, dump_path)
    classified = pd_src.classify_dump(dump).persist()
    try:
        classified.where(F.col("reason").isNotNull()).select("line_no", "reason", "line") \
            .write.mode("errorifexists").parquet(rejects_out)
        catalog = catalog_etl(dump)
        catalog.write.mode("errorifexists").parquet(catalog_out)
        written = spark.read.parquet(catalog_out)
        export_put_batches(written.select(*CATALOG_COLUMNS)).select("batch") \
            .write.mode("errorifexists").text(batches_out)
    finally:
        classified.unpersist()


# ------------------------------------------------------------- typed exports

def export_typed_items(catalog: DataFrame) -> DataFrame:
    """asin and its type-tagged JSON item (NULL attributes omitted)."""
    item = ti.item_struct(STRING_ATTRIBUTES, NUMBER_ATTRIBUTES, CATALOG_COLUMNS)
    return catalog.select("asin", F.to_json(item).alias("item"))


def export_put_batches(catalog: DataFrame, table_name: str = SHOP_TABLE, size: int = BATCH_SIZE) -> DataFrame:
    """All catalog items as put-request batches of at most ``size``."""
    items = catalog.select("asin", ti.item_struct(STRING_ATTRIBUTES, NUMBER_ATTRIBUTES, CATALOG_COLUMNS).alias("_item"))
    return ti.put_batches(items, "_item", table_name, "asin", size)


def write_put_batches(batches: DataFrame, path: str) -> None:
    """One batch per line as JSON text, into a new folder."""
    batches.select("batch").write.mode("errorifexists").text(path)


def import_put_batches(spark: SparkSession, path, layout: str = "lines") -> DataFrame:
    """Read batch files (lines, pretty documents, or auto) into typed rows:
    table_name plus the catalog attributes (absent ones NULL)."""
    reqs = ti.explode_put_batches(ti.read_put_batch_files(spark, path, layout))
    attrs = ti.attributes(F.col("item"))
    declared = {"asin": "S", "category": "S", "price": "N", "title": "S", "imUrl": "S"}
    return reqs.select(*ti.import_columns(attrs, declared), "table_name")


# ------------------------------------------------------------ catalog reports

def build_category_price_index(catalog: DataFrame) -> DataFrame:
    """Items with both a category and a price, keyed by (category, price)."""
    return (catalog.where(F.col("category").isNotNull() & F.col("price").isNotNull())
            .select("category", "price", "asin", "title", "imUrl"))


def write_category_price_index(index: DataFrame, path: str) -> None:
    """Write the index in the order of category, price and asin, and a table of
    what each file holds. The price in the order splits even the largest category
    over many files, and a range query opens only those it needs."""
    order = ["category", "price", "asin"]
    files = os.path.join(path, INDEX_FILES)
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(files)
    entry = F.struct("category", "price")
    (index.sparkSession.read.parquet(files).groupBy(F.col("_metadata.file_path").alias("file"))
     .agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
     .write.mode("errorifexists").parquet(os.path.join(path, INDEX_RANGES)))


def read_category_price_index(spark: SparkSession, path: str, category: str | None = None, at_most=None) -> DataFrame:
    """The written index, or just the items of ``category`` priced up to ``at_most``
    from the files that may hold some."""
    files = os.path.join(path, INDEX_FILES)
    stored = spark.read.parquet(files)
    if category is None:
        return stored
    first, last = F.col("first"), F.col("last")
    begins = (first["category"] < category) | ((first["category"] == category) & (first["price"] <= F.lit(at_most)))
    ranges = spark.read.parquet(os.path.join(path, INDEX_RANGES)).where(begins & (last["category"] >= category))
    names = [row.file for row in ranges.select("file").collect()]
    chosen = spark.read.schema(stored.schema).parquet(*names) if names else stored.limit(0)
    return range_condition(chosen, "category", category, "price", "<=", at_most)


def cheaper_alternatives(index: DataFrame) -> DataFrame:
    """For every item of the category-price index above zero the next cheaper one of
    its category, the first by asin where several cost the same.

    Prices, not items, are put in order, and each meets the one before it by its
    place there, so a large category spreads over many tasks."""
    on_sale = index.where(F.col("price") > 0)
    levels = on_sale.groupBy("category", "price").agg(F.min(F.struct("asin", "title")).alias("_item"))
    placed = with_position(levels, [F.col("category"), F.col("price")], "_at", "long")
    below = placed.select("category", (F.col("_at") + 1).alias("_at"), F.col("_item.asin").alias("alt_asin"),
                          F.col("price").alias("alt_price"), F.col("_item.title").alias("alt_title"))
    offers = placed.select("category", "price", "_at").join(below, ["category", "_at"], "left").drop("_at")
    return on_sale.join(offers, ["category", "price"]).select("asin", "category", "price", "alt_asin", "alt_price", "alt_title")


def category_item_counts_sorted(catalog: DataFrame) -> DataFrame:
    """Items per category, smallest first, ties by category."""
    counts = (catalog.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("items")))
    return with_position(counts, [F.col("items").asc(), F.col("category").asc()])


def cheapest_items_per_category(catalog: DataFrame, k: int = 3) -> DataFrame:
    """The k cheapest items above zero per category (ties by asin)."""
    priced = catalog.where(F.col("category").isNotNull() & (F.col("price") > 0))
    return (top_k_per_group(priced, ["category"], [F.col("price").asc(), F.col("asin").asc()], k)
            .select("category", F.col("pos").cast("int"), "asin", "price", "title"))


PRICE_QUERY_CATEGORY = "Computers Accessories"
PRICE_QUERY_BOUND = 15


def category_price_at_most(catalog: DataFrame, category: str = PRICE_QUERY_CATEGORY,
                           bound=PRICE_QUERY_BOUND) -> DataFrame:
    """Index range query: items of ``category`` priced at most ``bound``,
    numbered by price then asin."""
    hits = range_condition(catalog, "category", category, "price", "<=", bound)
    return with_position(hits.select(*CATALOG_COLUMNS), [F.col("price").asc(), F.col("asin").asc()])


# ---------------------------------------------------------------- job wrappers

def cheaper_alternatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next cheaper item of the same category for every item on sale, answered from the written
    index. Reads the tables of ``data_dir``."""
    path = scratch_path(spark, "category-price-index")
    write_category_price_index(build_category_price_index(read_table(spark, data_dir, CATALOG_ITEMS)), path)
    return cheaper_alternatives(read_category_price_index(spark, path))


def catalog_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog: one row per asin among complete records, from its complete line with the
    largest line_no, which ``line_no`` reports. Reads the tables of ``data_dir``."""
    return catalog_etl(read_table(spark, data_dir, PRODUCT_DUMP))


def catalog_etl_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the conversion cannot use, with the first reason and the text. Reads the tables of
    ``data_dir``."""
    return catalog_etl_rejects(read_table(spark, data_dir, PRODUCT_DUMP))


def catalog_etl_first_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n`` complete records among the first ``scan_cap`` lines in line_no order;
    rejected lines count toward the cap. Reads the tables of ``data_dir``."""
    return catalog_etl_first_batch(read_table(spark, data_dir, PRODUCT_DUMP))


def dump_duplicate_asins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asins on two or more parsable lines: lines, distinct texts, first and last line_no. Reads
    the tables of ``data_dir``."""
    return dump_duplicate_asins(read_table(spark, data_dir, PRODUCT_DUMP))


def also_bought_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed asin: how many distinct asins list it. Reads the tables of ``data_dir``."""
    return also_bought_in_degree(read_table(spark, data_dir, PRODUCT_DUMP))


def refresh_catalog_from_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the converted dump onto the catalog as whole-item puts: converted asins take the
    dump's values (source 'dump'), the rest stay ('catalog'). Reads the tables of ``data_dir``."""
    return refresh_catalog_from_dump(read_table(spark, data_dir, PRODUCT_DUMP),
                                     read_table(spark, data_dir, CATALOG_ITEMS))


def export_typed_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin and its type-tagged JSON item (NULL attributes omitted). Reads the tables of ``data_dir``."""
    return export_typed_items(read_table(spark, data_dir, CATALOG_ITEMS))


def export_put_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog items as put-request batches of at most ``size``. Reads the tables of ``data_dir``."""
    return export_put_batches(read_table(spark, data_dir, CATALOG_ITEMS))


def import_put_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as batch files under the shared checkpoint folder,
    then import them: the round trip must return the catalog unchanged."""
    from reelmart.session import scratch_path
    out = scratch_path(spark, "put-batches")
    write_put_batches(export_put_batches(read_table(spark, data_dir, CATALOG_ITEMS)), out)
    return import_put_batches(spark, out)


def build_category_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with both a category and a price, keyed by (category, price). Reads the tables of
    ``data_dir``."""
    return build_category_price_index(read_table(spark, data_dir, CATALOG_ITEMS))


def category_item_counts_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per category, smallest first, ties by category. Reads the tables of ``data_dir``."""
    return category_item_counts_sorted(read_table(spark, data_dir, CATALOG_ITEMS))


def cheapest_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k cheapest items above zero per category (ties by asin). Reads the tables of ``data_dir``."""
    return cheapest_items_per_category(read_table(spark, data_dir, CATALOG_ITEMS))


def category_price_at_most_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index range query: items of ``category`` priced at most ``bound``, numbered by price then
    asin. Reads the tables of ``data_dir``."""
    return category_price_at_most(read_table(spark, data_dir, CATALOG_ITEMS))


# DuckDB statements stating the same results over the raw tables.

CATEGORY_ITEM_COUNTS_SORTED_SQL = """
SELECT category, items, CAST(row_number() OVER (ORDER BY items, category) AS INTEGER) AS pos
FROM (SELECT category, count(*) AS items FROM catalog_items WHERE category IS NOT NULL GROUP BY category)
"""

CHEAPEST_ITEMS_PER_CATEGORY_SQL = """
SELECT category, pos, asin, price, title FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY price, asin) AS INTEGER) AS pos,
         asin, price, title
  FROM catalog_items WHERE category IS NOT NULL AND price > 0)
WHERE pos <= 3
"""

CATEGORY_PRICE_AT_MOST_SQL = """
SELECT asin, category, price, title, imUrl,
       CAST(row_number() OVER (ORDER BY price, asin) AS INTEGER) AS pos
FROM catalog_items WHERE category = 'Computers Accessories' AND price <= 15
"""

BUILD_CATEGORY_PRICE_INDEX_SQL = """
SELECT category, price, asin, title, imUrl FROM catalog_items
WHERE category IS NOT NULL AND price IS NOT NULL
"""


def dump_reject_reason_counts(dump: DataFrame) -> DataFrame:
    """Dump lines per reject reason (NULL reason = complete) and their share of
    all lines: a quality monitor for successive dumps."""
    reasons = pd_src.classify_dump(dump).select("reason")
    total = dump.select(F.count(F.lit(1))).scalar()
    return (reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
            .select("reason", "lines", (F.col("lines") / total).alias("share")))


def dump_reject_reason_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines per reject reason (NULL reason = complete) and their share of all lines: a
    quality monitor for successive dumps. Reads the tables of ``data_dir``."""
    return dump_reject_reason_counts(read_table(spark, data_dir, PRODUCT_DUMP))


def first_batch_put_request(first: DataFrame, table_name: str = SHOP_TABLE) -> DataFrame:
    """The accepted first records as a single put-request batch (at most 25
    items, so one batch), items in line order."""
    items = first.select("line_no", ti.item_struct(STRING_ATTRIBUTES, NUMBER_ATTRIBUTES, CATALOG_COLUMNS)
                         .alias("_item"))
    listed = items.agg(F.sort_array(F.collect_list(F.struct("line_no", "_item"))).alias("_l"))
    requests = F.transform(F.col("_l"), lambda e: F.struct(F.struct(e["_item"].alias("Item")).alias("PutRequest")))
    return listed.select(F.size("_l").cast("int").alias("n_items"),
                         F.to_json(F.create_map(F.lit(table_name), requests)).alias("batch"))


def write_first_batch(spark: SparkSession, dump_path: str, out_path: str) -> None:
    """Convert the first batch of the dump and write it as one batch document."""
    dump = spark.read.parquet(dump_path)
    first_batch_put_request(catalog_etl_first_batch(dump)).select("batch") \
        .coalesce(1).write.mode("errorifexists").text(out_path)


def run_refresh_catalog_from_dump(spark: SparkSession, dump_path: str, catalog_path: str, out_path: str,
                                  quarantine_path: str, index_path: str) -> None:
    """Convert the dump, quarantine its rejected lines, write the refreshed
    table to a new location (the old one stays) and rebuild its index. The same
    inputs always give the same table."""
    dump = spark.read.parquet(dump_path)
    catalog_etl_rejects(dump).write.mode("errorifexists").parquet(quarantine_path)
    refresh_catalog_from_dump(dump, spark.read.parquet(catalog_path)).write.mode("errorifexists").parquet(out_path)
    write_category_price_index(build_category_price_index(spark.read.parquet(out_path)), index_path)


def category_price_stats(catalog: DataFrame) -> DataFrame:
    """Per category: items, items with a price, and the smallest, mean and
    largest price (NULL prices ignored, zero prices included), for pricing
    reviews of the catalog."""
    return (catalog.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"), F.count("price").alias("priced"),
                 F.min("price").alias("min_price"), F.avg("price").cast("double").alias("mean_price"),
                 F.max("price").alias("max_price")))


def category_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: items, items with a price, and the smallest, mean and largest price (NULL
    prices ignored, zero prices included), for pricing reviews of the catalog. Reads the tables of
    ``data_dir``."""
    return category_price_stats(read_table(spark, data_dir, CATALOG_ITEMS))


CATEGORY_PRICE_STATS_SQL = """
SELECT category, count(*) AS items, count(price) AS priced, min(price) AS min_price,
       avg(price) AS mean_price, max(price) AS max_price
FROM catalog_items WHERE category IS NOT NULL GROUP BY category
"""

CHEAPER_ALTERNATIVES_SQL = """
WITH on_sale AS (SELECT * FROM catalog_items WHERE category IS NOT NULL AND price > 0),
levels AS (SELECT category, price, min(asin) AS asin, arg_min(struct_pack(title := title), asin).title AS title
           FROM on_sale GROUP BY category, price),
offers AS (SELECT category, price, lag(asin) OVER w AS alt_asin, lag(price) OVER w AS alt_price, lag(title) OVER w AS alt_title
           FROM levels WINDOW w AS (PARTITION BY category ORDER BY price))
SELECT asin, category, price, alt_asin, alt_price, alt_title FROM on_sale JOIN offers USING (category, price)
"""
