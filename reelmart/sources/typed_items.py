"""Type-tagged items, the wire form of a keyed store.

An item is a JSON object mapping attribute names to typed values:
``{"S": text}``, ``{"N": decimal text}`` or ``{"M": {name: typed value}}``.
Import turns items into plain typed columns; export writes rows back as items
and wraps them in put-request batches. Everything is JSON functions over
columns, so a batch file of any size is read by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import decimal_plain_text, json_object, last_values, read_once
from reelmart.operators.aggregates import with_position

# Compact JSON of one typed scalar, as Spark re-serialises a member read as text.
S_VALUE = '^\\{"S":"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"\\}$'
N_VALUE = '^\\{"N":"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"\\}$'
M_VALUE = '(?s)^\\{"M":\\{.*\\}\\}$'
# Typed values in JSON text: a string, an S or N value, and a map whose values are marks.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SCALAR = rf'\{{\s*"[SN]"\s*:\s*{_STRING}\s*\}}'
_MEMBER = rf'{_STRING}\s*:\s*#\s*'
_MAP_OF_MARKS = rf'\{{\s*"M"\s*:\s*\{{\s*(?:{_MEMBER}(?:,\s*{_MEMBER})*+)?\}}\s*\}}'
_NUMBER_VALUE = r'\{\s*"N"\s*:\s*"((?:[^"\\]|\\.)*+)"\s*\}'
# Accepted number text: optional minus, digits, optional point with digits.
_NUMBER_TEXT = "^-?([0-9]+)(\\.[0-9]+)?\\z"
MAX_INTEGER_DIGITS = 28

DECIMAL = "decimal(38,10)"


def attributes(item) -> Column:
    """The item's attributes as a map of name to the typed value's JSON text;
    NULL when the item is not a JSON object."""
    c = F.col(item) if isinstance(item, str) else item
    return read_once(json_object(c, "map<string,string>"), last_values)


def s_text(value: Column) -> Column:
    """The text of an ``{"S": text}`` value; NULL for any other shape."""
    return F.when(value.rlike(S_VALUE), F.from_json(value, "S string")["S"])


def n_text(value: Column) -> Column:
    """The number text of an ``{"N": text}`` value; NULL for any other shape."""
    return F.when(value.rlike(N_VALUE), F.from_json(value, "N string")["N"])


def m_map(value: Column) -> Column:
    """A map value's members as name -> typed value text."""
    return F.when(value.rlike(M_VALUE), F.from_json(value, "M map<string,string>")["M"])


def typed_value_ok(v: Column) -> Column:
    """S or N holding a string, or M holding an object of such values, at any
    depth. Scalars shrink to a mark, then the maps that hold marks only, from
    the inside out."""
    marked = F.regexp_replace(v, _SCALAR, "#")
    maps = F.sequence(F.lit(1), F.size(F.split(v, '"M"')))
    return v.startswith("{") & (F.trim(F.aggregate(maps, marked, lambda text, _: F.regexp_replace(text, _MAP_OF_MARKS, "#"))) == "#")


def number_text_ok(t: Column) -> Column:
    """Whether number text is an optional minus, digits and an optional fraction, with at most 28 integer digits (leading zeros aside)."""
    digits = F.regexp_extract(t, _NUMBER_TEXT, 1)
    return t.rlike(_NUMBER_TEXT) & (F.length(F.ltrim(digits, F.lit("0"))) <= MAX_INTEGER_DIGITS)


def all_number_texts(attrs: Column) -> Column:
    """Every N text of the item as written, those in maps at any depth included."""
    return F.flatten(F.transform(F.map_values(attrs), lambda v: F.regexp_extract_all(v, F.lit(_NUMBER_VALUE), F.lit(1))))


def import_columns(attrs: Column, declared: dict) -> list[Column]:
    """Plain columns from an attribute map: ``S`` attributes as text, ``N`` as
    DECIMAL(38,10), ``M`` as a map of name to S or N text. For a map with known
    members these may be declared in turn, to any depth; it then becomes a struct.
    An absent attribute or one with another tag is NULL."""
    cols = []
    for name, tag in declared.items():
        v = attrs[name]
        if isinstance(tag, dict):
            members = m_map(v)
            cols.append(F.when(members.isNotNull(), F.struct(*import_columns(last_values(members), tag))).alias(name))
        elif tag == "S":
            cols.append(s_text(v).alias(name))
        elif tag == "N":
            cols.append(n_text(v).try_cast(DECIMAL).alias(name))
        elif tag == "M":
            inner = m_map(v)
            cols.append(F.when(inner.isNotNull(),
                               F.transform_values(inner, lambda k, x: F.coalesce(s_text(x), n_text(x))))
                        .alias(name))
        else:
            raise ValueError(f"unknown type tag {tag}")
    return cols


def extra_attributes(attrs: Column, declared: list[str]) -> Column:
    """Undeclared attributes as name -> S or N text as written (a map value
    keeps its JSON text)."""
    others = F.map_filter(attrs, lambda k, v: ~k.isin(*declared))
    return F.transform_values(others, lambda k, v: F.coalesce(s_text(v), n_text(v), v))


def item_struct(string_cols: list[str], number_cols: list[str], cols: list[str]) -> Column:
    """The item as a struct of tag structs (NULL attributes stay NULL and are
    dropped by ``to_json``)."""
    members = []
    for c in cols:
        if c in string_cols:
            members.append(F.when(F.col(c).isNotNull(), F.struct(F.col(c).cast("string").alias("S"))).alias(c))
        elif c in number_cols:
            members.append(F.when(F.col(c).isNotNull(), F.struct(decimal_plain_text(F.col(c)).alias("N")))
                           .alias(c))
    return F.struct(*members)


def put_batches(items: DataFrame, item_col: str, table_name: str, key: str, size: int = 25) -> DataFrame:
    """Wrap items as put requests, ``size`` per batch but for the last.

    Items are numbered in the order of their key over all range partitions, so
    any number of tasks forms batches and the same input always gives the same
    ones. ``item_col`` holds an item struct. Columns: batch_id, n_items, batch
    (JSON text ``{table: [{"PutRequest": {"Item": ...}}]}``)."""
    numbered = with_position(items.select(key, item_col), [F.col(key)], "_n", "long")
    batch_id = F.floor((F.col("_n") - 1) / F.lit(size))
    grouped = (numbered.groupBy(batch_id.alias("batch_id"))
               .agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("_k"), F.col(item_col).alias("_i"))))
                    .alias("_items")))
    requests = F.transform(F.col("_items"), lambda e: F.struct(F.struct(e["_i"].alias("Item")).alias("PutRequest")))
    return grouped.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.size("_items").cast("int").alias("n_items"),
        F.to_json(F.create_map(F.lit(table_name), requests)).alias("batch"))


BATCH_SCHEMA = "map<string, array<struct<PutRequest: struct<Item: string>>>>"


def read_put_batch_files(spark: SparkSession, path, layout: str = "lines") -> DataFrame:
    """Read batch files as text: ``lines`` has one batch per line (splittable),
    ``document`` one pretty-printed batch per file, ``auto`` reads each file
    whole and takes it as one document when it parses, else line by line."""
    if layout == "lines":
        return spark.read.text(path).select(F.col("value").alias("batch"))
    whole = spark.read.text(path, wholetext=True).select(F.col("value").alias("v"))
    if layout == "document":
        return whole.select(F.col("v").alias("batch"))
    as_doc = F.from_json(F.col("v"), BATCH_SCHEMA)
    docs = F.when(as_doc.isNotNull(), F.array(F.col("v"))).otherwise(F.split(F.col("v"), "\r?\n"))
    return whole.select(F.explode(docs).alias("batch"))


def explode_put_batches(batches: DataFrame, batch_col: str = "batch") -> DataFrame:
    """One row per put request: table_name, pos (position in its list), item
    (JSON text). Blank lines are skipped."""
    parsed = batches.where(F.trim(F.col(batch_col)) != "").select(
        F.explode(F.from_json(F.col(batch_col), BATCH_SCHEMA)).alias("table_name", "_reqs"))
    return parsed.select("table_name", F.posexplode("_reqs").alias("pos", "_r")).select(
        "table_name", "pos", F.col("_r.PutRequest.Item").alias("item"))


def import_typed_items(items: DataFrame, declared: dict[str, str], item_col: str = "item",
                       extra: bool = False) -> DataFrame:
    """Plain typed columns from a column of type-tagged JSON items; ``declared``
    maps attribute names to their tag (S, N or M). With ``extra``, undeclared
    attributes are kept as a map of name to text."""
    attrs = attributes(F.col(item_col))
    others = [c for c in items.columns if c != item_col]
    cols = import_columns(attrs, declared)
    if extra:
        cols.append(extra_attributes(attrs, list(declared)).alias("extra"))
    return items.select(*others, *cols)
