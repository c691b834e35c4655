"""Spec sheets of products: type-tagged items whose maps nest to any depth,
listed one specification a row, or kept as nested columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.barrier import parse_once
from reelmart.functions.text import last_values
from reelmart.operators.keyed import latest_per_key
from reelmart.sources import typed_items as ti
from reelmart.sources.tables import SPEC_PUTS, read_table


def classify_sheets(puts: DataFrame) -> DataFrame:
    """Every put with its item, the sheet's ``id``, and ``valid``: whether the item
    is an object of typed values with a non-empty text as ``id`` and no bad number
    at any depth."""
    parsed = parse_once(puts.select("request_id", "item"), _attrs=ti.attributes("item"))
    attrs, sheet_id = F.col("_attrs"), ti.s_text(F.col("_attrs")["id"])
    valid = (F.forall(F.map_values(attrs), lambda v: F.coalesce(ti.typed_value_ok(v), F.lit(False))) & (sheet_id != "")
             & F.forall(ti.all_number_texts(attrs), ti.number_text_ok))
    return parsed.select("request_id", "item", sheet_id.alias("id"), attrs.alias("attrs"), F.coalesce(valid, F.lit(False)).alias("valid"))


def latest_sheets(puts: DataFrame) -> DataFrame:
    """The valid put with the largest ``request_id`` of each ``id``, as its attributes
    in ``attrs``. Puts combine before the shuffle, so one product may have any number."""
    valid = classify_sheets(puts).where("valid").withColumn("entries", F.map_entries("attrs"))
    return latest_per_key(valid, ["id"], "request_id", ["entries"]).select(
        "id", "request_id", F.map_from_entries("entries").alias("attrs"))


def flat_values(attrs: Column) -> Column:
    """All scalar values of a typed item at any depth as ``path`` and ``value``. Each
    step opens the outermost maps that are left, and a sheet takes as many steps as
    it has maps, at most."""
    def members(found: Column, path: Column) -> Column:
        name = F.replace(F.replace(found["key"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        return F.struct(F.concat(path, F.lit("/"), name).alias("path"), found["value"].alias("value"))

    def open_maps(values: Column, _: Column) -> Column:
        return F.flatten(F.transform(values, lambda v: F.when(v["value"].rlike(ti.M_VALUE), F.transform(
            F.map_entries(last_values(ti.m_map(v["value"]))), lambda e: members(e, v["path"]))).otherwise(F.array(v))))

    maps = F.size(F.split(F.array_join(F.map_values(attrs), ","), '"M"'))
    return F.aggregate(F.sequence(F.lit(1), maps), F.transform(F.map_entries(attrs), lambda e: members(e, F.lit(""))), open_maps)


def spec_sheet_import(puts: DataFrame) -> DataFrame:
    """Every specification of the current sheets: ``id``, ``path`` (the names that
    lead to it, each after a /; ~ and / in names are written ~0 and ~1), its text and,
    if it is one, its number. Of a name given twice the last value counts."""
    listed = latest_sheets(puts).select("id", F.inline(flat_values(F.col("attrs"))))
    number = ti.n_text(F.col("value"))
    return listed.select("id", "path", F.coalesce(ti.s_text(F.col("value")), number).alias("value"),
                         number.try_cast(ti.DECIMAL).alias("number"))


def run_spec_sheet_import(spark: SparkSession, puts_path: str, sheets_out: str, quarantine_out: str, declared: dict) -> None:
    """Write the current sheets as a table with the ``declared`` attributes as typed
    columns, maps nested in maps as nested columns, and invalid puts with their item
    text to a quarantine. Both folders are new."""
    puts = spark.read.parquet(puts_path)
    (classify_sheets(puts).where("not valid").select("request_id", "item")
     .write.mode("errorifexists").parquet(quarantine_out))
    (latest_sheets(puts).select("request_id", *ti.import_columns(F.col("attrs"), declared))
     .write.mode("errorifexists").parquet(sheets_out))


def spec_sheet_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specification of the current sheets. Reads the tables of ``data_dir``."""
    return spec_sheet_import(read_table(spark, data_dir, SPEC_PUTS))
