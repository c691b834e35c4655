"""The product dump against the shop: the puts that bring the keyed product table
in line with it, and the category tree its products make up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.catalog import CATALOG_COLUMNS, catalog_etl, export_put_batches, write_put_batches
from reelmart.session import materialize, scratch_path
from reelmart.sources.product_dump import parsable_records, typed_fields
from reelmart.sources.tables import CATALOG_ITEMS, PRODUCT_DUMP, read_table

COMPARED = ["category", "imUrl", "price", "title"]
NODE_SEPARATOR = " > "


def catalog_sync_puts(dump: DataFrame, catalog: DataFrame) -> DataFrame:
    """The clean products of the dump that the table lacks ('insert') or holds with
    other values ('replace'), with the names of the values that changed. What the
    table has and the dump doesn't stays as it is."""
    stored = catalog.select("asin", F.struct(*COMPARED).alias("_stored"))
    clean = catalog_etl(dump).select(*CATALOG_COLUMNS)
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_stored.{c}")), F.lit(c)) for c in COMPARED]))
    missing = F.col("_stored").isNull()
    return (clean.join(stored, "asin", "left")
            .select("asin", F.when(missing, "insert").otherwise("replace").alias("action"),
                    F.when(missing, F.array(*map(F.lit, COMPARED))).otherwise(differing).alias("changed"),
                    "category", "price", "title", "imUrl")
            .where(F.size("changed") > 0))


def write_catalog_sync(dump: DataFrame, catalog: DataFrame, batches_out: str) -> DataFrame:
    """Write the puts of ``catalog_sync_puts`` as request batches to a new folder and
    return them with what each one changes."""
    puts = materialize(catalog_sync_puts(dump, catalog))
    write_put_batches(export_put_batches(puts.select(*CATALOG_COLUMNS)), batches_out)
    return puts


def category_nodes(rec: Column) -> Column:
    """All nodes of the category tree that a parsed record belongs to, each once:
    every beginning of each of its paths. A path ends before its first element that
    isn't a string, and what isn't a list (or tuple) is no path."""
    def elements(value: Column) -> Column:
        return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))

    def beginnings(path: Column) -> Column:
        is_text = F.transform(path, lambda v: F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)))
        end = F.array_position(is_text, False)
        names = F.transform(F.slice(path, 1, F.when(end > 0, end - 1).otherwise(F.size(path)).cast("int")),
                            lambda v: F.try_variant_get(v, "$", "string"))
        return F.transform(names, lambda _, i: F.array_join(F.slice(names, 1, i + 1), NODE_SEPARATOR))

    paths = elements(F.try_variant_get(rec, "$.categories", "variant"))
    found = F.transform(paths, lambda p: F.coalesce(beginnings(elements(p)), F.array().cast("array<string>")))
    return F.coalesce(F.array_distinct(F.flatten(found)), F.array().cast("array<string>"))


def category_tree_summary(dump: DataFrame) -> DataFrame:
    """Per node of the category tree the number of products at or below it, and of
    those with a price their number and smallest, largest and mean price.

    Of each asin the record with the largest line_no counts. Only nodes and prices
    are shuffled, and a node's products are added up before they meet."""
    slim = parsable_records(dump).select("asin", "line_no", category_nodes(F.col("rec")).alias("nodes"),
                                         typed_fields(F.col("rec"))["price"].alias("price"))
    latest = slim.groupBy("asin").agg(F.max_by(F.struct("nodes", "price"), "line_no").alias("_r"))
    return (latest.select(F.explode("_r.nodes").alias("path"), F.col("_r.price").alias("price")).groupBy("path")
            .agg(F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg("price").cast("double").alias("mean_price")))


def catalog_sync_puts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the puts that the product table needs as request batches to the shared
    checkpoint folder and return them. Reads the tables of ``data_dir``."""
    return write_catalog_sync(read_table(spark, data_dir, PRODUCT_DUMP), read_table(spark, data_dir, CATALOG_ITEMS),
                              scratch_path(spark, "catalog-sync"))


def category_tree_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category tree of the dump's products. Reads the tables of ``data_dir``."""
    return category_tree_summary(read_table(spark, data_dir, PRODUCT_DUMP))
