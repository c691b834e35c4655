"""The product metadata dump: one Python dict literal per line, often gzipped.

Python literals are not JSON: strings use single quotes, may carry a ``u``
prefix, and ``None``/``True``/``False`` stand for null and booleans. Each line
is rewritten to JSON with a tokenizer made of Spark's own regular-expression
and higher-order functions (no Python per row), then parsed as a variant so
every member keeps its JSON type. Lines the rewrite or the parse rejects are
unparsable, which covers blank and truncated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.barrier import parse_once
from reelmart.functions.text import json_object
from reelmart.sources.tables import spread_for_parsing

# Tokens of a Python literal: quoted strings (with an optional prefix), numbers,
# the three keywords, punctuation, and any other single character (invalid).
# String bodies use possessive loops, so long strings need no regex recursion.
_TOKEN = ("(?s)[uUbB]?'[^'\\\\]*+(?:\\\\.[^'\\\\]*+)*+'"
          '|[uUbB]?"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'
          "|-?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
          "|None|True|False"
          "|[{}\\[\\]():,]"
          "|\\S")

_NUMBER = "^-?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][-+]?[0-9]+)?\\z"
_QUOTES = ("'", '"')
_PREFIXES = ("u", "U", "b", "B")

# Parts of a string's body: an escape, a character that JSON must escape, or a
# run of others. An octal escape has one to three digits.
_PART = ("\\\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|[^\\x00-\\x1f])"
         '|[\\x00-\\x1f"]'
         '|[^\\\\\\x00-\\x1f"]+'
         "|\\\\")
_NOT_PLAIN = '[\\\\\\x00-\\x1f"]'
# What no JSON text holds: marks a line as unparsable.
_INVALID = "\u0000"


def _string_body(t: Column) -> tuple[Column, Column]:
    """(is_string, body) of a token: a quoted string, maybe with a prefix."""
    first = F.substring(t, 1, 1)
    prefixed = first.isin(*_PREFIXES) & F.substring(t, 2, 1).isin(*_QUOTES)
    start = F.when(prefixed, F.lit(2)).otherwise(F.lit(1))
    is_string = (first.isin(*_QUOTES) | prefixed) & (F.length(t) >= start + 1)
    body = F.substring(t, start + 1, F.length(t) - start - 1)
    return is_string, body


def _json_character(code: Column) -> Column:
    """The JSON escape of a code point: two of them beyond the first 65,536."""
    def unit(n: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.hex(n), 4, "0"))

    high = F.shiftright(code, 10) + 0xD7C0
    return (F.when(code < 0x10000, unit(code))
            .when(code < 0x110000, F.concat(unit(high), unit(code.bitwiseAND(F.lit(0x3FF)) + 0xDC00))))


def _part_to_json(p: Column) -> Column:
    """One part of a string's body as JSON, or NULL if no literal may hold it."""
    kind = F.substring(p, 2, 1)
    hexadecimal = F.conv(F.substring(p, 3, 8), 16, 10).cast("long")
    octal = F.conv(F.substring(p, 2, 3), 8, 10).cast("long")
    return (F.when(p == '"', F.lit('\\"'))
            .when(p.isin("\r", "\u0000"), F.lit(None))
            .when(p < " ", _json_character(F.ascii(p).cast("long")))
            .when(~p.startswith("\\"), p)
            .when(kind.isin("x", "u", "U"), F.when(F.length(p) > 2, _json_character(hexadecimal)))
            .when(kind.between("0", "7"), _json_character(octal))
            .when(kind.isin("n", "t", "r", "b", "f", "\\", '"'), p)
            .when(kind == "'", kind)
            .when(kind == "a", F.lit("\\u0007"))
            .when(kind == "v", F.lit("\\u000b"))
            .when(kind != "N", F.concat(F.lit("\\\\"), kind)))


def _escape_body(body: Column) -> Column:
    """A string's body with Python's escapes turned into JSON's (slow path, rare)."""
    parts = F.regexp_extract_all(body, F.lit(_PART), 0)
    return F.array_join(F.transform(parts, lambda p: F.coalesce(_part_to_json(p), F.lit(_INVALID))), "")


def _number_token_to_json(t: Column) -> Column:
    fixed = F.regexp_replace(t, "^(-?)\\.", "$10.")       # .5 -> 0.5
    return F.regexp_replace(fixed, "\\.($|[eE])", ".0$1")  # 1. -> 1.0


def _token_to_json(t: Column) -> Column:
    """One token as JSON text, or NULL for a token no literal may hold.
    Punctuation and plain strings take the cheap branches."""
    is_string, body = _string_body(t)
    return (F.when(t.isin("{", "}", "[", "]", ":", ","), t)
            .when(is_string & ~body.rlike(_NOT_PLAIN), F.concat(F.lit('"'), body, F.lit('"')))
            .when(is_string, F.concat(F.lit('"'), _escape_body(body), F.lit('"')))
            .when(t == "None", F.lit("null"))
            .when(t == "True", F.lit("true"))
            .when(t == "False", F.lit("false"))
            .when(t == "(", F.lit("["))
            .when(t == ")", F.lit("]"))
            .when(t.rlike(_NUMBER), _number_token_to_json(t)))


def python_literal_to_json(line) -> Column:
    """JSON text of a Python literal, one token a line. A token that is not part
    of a literal becomes a control character, so the JSON parse rejects it.

    No JSON string holds a raw line break, so what Python allows and JSON does
    not is found by the breaks between tokens: strings side by side are one,
    a comma may stand before a closing bracket, and keys may be numbers or
    keywords (their text becomes the key). Names of characters (``\\N{...}``)
    are not supported. Each line is tokenized once, in one pass."""
    c = F.col(line) if isinstance(line, str) else line
    tokens = F.transform(F.regexp_extract_all(c, F.lit(_TOKEN), 0),
                         lambda t: F.coalesce(_token_to_json(t), F.lit(_INVALID)))
    js = F.replace(F.array_join(tokens, "\n"), F.lit('"\n"'), F.lit(""))
    for bracket in "[{":
        js = F.replace(js, F.lit(f"{bracket}\n,"), F.lit(_INVALID))
    for bracket in "]}":
        js = F.replace(js, F.lit(f",\n{bracket}"), F.lit(bracket))
    return F.regexp_replace(js, '\n([^"\n{}\\[\\],:]+)\n:', '\n"$1"\n:')


def _is_type(v: Column, path: str, prefix: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")).startswith(prefix), F.lit(False))


def _present(v: Column, path: str) -> Column:
    sub = F.try_variant_get(v, path, "variant")
    return sub.isNotNull() & ~F.is_variant_null(sub)


_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse_dump_lines(dump: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rec``, the record as a variant, NULL for unparsable lines. Of a key
    given twice the last value counts, as in Python; Spark's parser does the same
    once the session allows it, which this sets."""
    dump.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    dump = spread_for_parsing(dump)
    with_js = parse_once(dump, _js=python_literal_to_json(F.col(line_col)))
    rec = json_object("_js", "variant")
    return parse_once(with_js, rec=rec).drop("_js")


def typed_fields(rec: Column) -> dict[str, Column]:
    """Fields and checks of a parsed record, as in the catalog conversion."""
    price_type = F.schema_of_variant(F.try_variant_get(rec, "$.price", "variant"))
    price_numeric = F.coalesce(F.regexp_extract(price_type, "^[A-Z]+", 0).isin(*_NUMERIC_TYPES), F.lit(False))
    price_string = F.coalesce(price_type == "STRING", F.lit(False))
    price_text = F.try_variant_get(rec, "$.price", "string")
    price = (F.when(price_numeric, F.try_variant_get(rec, "$.price", "decimal(38,10)"))
             .when(price_string,
                   F.regexp_replace(price_text, "^\\s+|\\s+$", "").try_cast("decimal(38,10)")))
    category = F.try_variant_get(rec, "$.categories[1][1]", "string")
    return {
        "asin_ok": _is_type(rec, "$.asin", "STRING"),
        "asin": F.try_variant_get(rec, "$.asin", "string"),
        "title_ok": _present(rec, "$.title"),
        "title": F.try_variant_get(rec, "$.title", "string"),
        "price_ok": _present(rec, "$.price"),
        "price_valid": price.isNotNull(),
        "price": price,
        "imurl_ok": _present(rec, "$.imUrl"),
        "imUrl": F.try_variant_get(rec, "$.imUrl", "string"),
        "category_ok": _is_type(rec, "$.categories[1][1]", "STRING"),
        "raw_category": category,
    }


def clean_category(c: Column) -> Column:
    """Delete every ``&``, then turn each pair of spaces into one in a single
    left-to-right pass, so 'Air  &  Heat' becomes 'Air  Heat'."""
    return F.replace(F.replace(c, F.lit("&"), F.lit("")), F.lit("  "), F.lit(" "))


def reject_reason(rec: Column, f: dict[str, Column]) -> Column:
    """The first reason a line cannot be used, or NULL for a complete record."""
    return (F.when(rec.isNull(), F.lit("unparsable"))
            .when(~f["asin_ok"], F.lit("no_asin"))
            .when(~f["title_ok"], F.lit("no_title"))
            .when(~f["price_ok"], F.lit("no_price"))
            .when(~f["price_valid"], F.lit("bad_price"))
            .when(~f["imurl_ok"], F.lit("no_imurl"))
            .when(~f["category_ok"], F.lit("no_category")))


def classify_dump(dump: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Every dump line with its reason (NULL when complete) and clean values:
    order_col, line, reason, asin, category, price, title, imUrl."""
    parsed = parse_dump_lines(dump.select(order_col, line_col), line_col)
    f = typed_fields(F.col("rec"))
    return parsed.select(
        order_col, line_col,
        reject_reason(F.col("rec"), f).alias("reason"),
        f["asin"].alias("asin"),
        clean_category(f["raw_category"]).alias("category"),
        f["price"].alias("price"),
        f["title"].alias("title"),
        f["imUrl"].alias("imUrl"))


def parsable_records(dump: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Lines that are dict literals with a string asin: order_col, line, asin, rec."""
    parsed = parse_dump_lines(dump.select(order_col, line_col), line_col)
    return (parsed.where(F.col("rec").isNotNull() & _is_type(F.col("rec"), "$.asin", "STRING"))
            .select(order_col, line_col, F.try_variant_get("rec", "$.asin", "string").alias("asin"), "rec"))


def read_dump_lines(spark: SparkSession, path) -> DataFrame:
    """Read gzip-compressed (or plain) dump files as (line_no, line).

    A gzip file cannot be split, so each is read by one task; pass a folder or
    pattern of many files to read them in parallel. ``line_no`` rises with the
    file's name, then with the line's place in it, and may have gaps: it is the
    file's rank times 2**40, plus the first byte of the line's split, plus the
    line's position there. A split has no more lines than bytes, so numbers of
    two splits never meet."""
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_mid")))
    # One task reads a whole split, so ids rise with the line's position.
    splits = raw.groupBy("_file", "_start").agg(F.min("_mid").alias("_first"))
    files = splits.select("_file").distinct().withColumn("_fileno", F.row_number().over(Window.orderBy("_file")) - 1)
    # A line that begins where a split ends belongs to that split.
    base = F.col("_fileno").cast("long") * F.lit(1 << 40) + F.col("_start") + (F.col("_start") > 0).cast("long")
    numbered = splits.join(files, "_file").select("_file", "_start", (base - F.col("_first")).alias("_base"))
    return raw.join(numbered, ["_file", "_start"]).select((F.col("_base") + F.col("_mid")).alias("line_no"), "line")
