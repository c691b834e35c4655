"""String, number-text and markup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def last_field(line, sep: str = ",") -> Column:
    """The text after the last separator once trailing separators are dropped,
    or the whole (trimmed) line when none is left. Commas inside a title thus
    never reach the genre field."""
    return F.substring_index(F.rtrim(col_of(line), F.lit(sep)), sep, -1)


def split_drop_trailing(field, sep: str = "|") -> Column:
    """Split like Java's ``String.split``: trailing empty tokens are dropped, so a
    field of separators alone gives no token, while an empty field gives one
    empty token and ``a||b`` keeps the empty token in the middle."""
    c = col_of(field)
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)))


def split_distinct_nonempty(field, sep: str = "|") -> Column:
    """Split at ``sep``, drop empty tokens and repeats; tokens stay verbatim."""
    pattern = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return F.array_distinct(F.filter(F.split(col_of(field), pattern, -1), lambda t: t != ""))


def int_or_null(text) -> Column:
    """An INT from text that is an optional sign and digits within INT range;
    anything else (spaces, fractions, overflow) is NULL."""
    c = col_of(text)
    return F.when(c.rlike("^[+-]?[0-9]+\\z"), c.try_cast("int"))


def read_once(value: Column, use) -> Column:
    """``use(value)``, with a costly ``value`` computed once however often it is
    read there: a function over a list of one binds it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def json_object(text, kind: str) -> Column:
    """The text as a value of the type ``kind`` if all of it is one JSON object,
    white space around it aside; NULL for anything else, also for text after an
    object. Of a name given twice a struct has the last value, a map has both.

    The parser stops after the first whole value. So the text is put into a list,
    followed by a member named after the text's hash: only if the list holds one
    object and that member comes next was the text read to its end."""
    c = col_of(text)
    mark = F.xxhash64(c).cast("string")
    whole = F.from_json(F.concat(F.lit('{"v":['), c, F.lit('],"'), mark, F.lit('":[]}')), f"map<string,array<{kind}>>",
                        {"allowSingleQuotes": "false"})

    def only(parsed: Column) -> Column:
        one = (F.map_keys(parsed) == F.array(F.lit("v"), mark)) & (F.size(parsed["v"]) == 1)
        return F.when(one, parsed["v"][0])

    return F.when(c.rlike("^\\s*\\{"), read_once(whole, only))


def last_values(members: Column) -> Column:
    """A map read from JSON with the last value of each name that occurs twice."""
    names, entries = F.map_keys(members), F.map_entries(members)
    final = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), members).otherwise(F.map_from_entries(final))


def decimal_plain_text(value) -> Column:
    """A decimal as plain text without trailing fractional zeros or a trailing
    point: 58.0000000000 gives '58', 1.8000 gives '1.8', 0 gives '0'."""
    s = col_of(value).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, "(\\.[0-9]*?)0+$", "$1"), "\\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)


def html_escape(text) -> Column:
    """Escape & < > " once, as &amp; &lt; &gt; &quot; (ampersand first)."""
    c = col_of(text)
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(ent))
    return c


# A number in Java exponent form, as Spark writes large or tiny doubles.
EXP_FORM = "^(-?)([0-9])\\.([0-9]+)E(-?[0-9]+)$"


def json_number_text(text) -> Column:
    """Spark renders a JSON number read as text with Java's shortest form, which
    switches to exponent notation outside [1e-3, 1e7). Rewrite such a form as a
    plain decimal with at least one fractional digit (1.0E7 gives '10000000.0')."""
    c = col_of(text)
    m = F.regexp_extract(c, EXP_FORM, 0)
    sign = F.regexp_extract(c, EXP_FORM, 1)
    head = F.regexp_extract(c, EXP_FORM, 2)
    tail = F.regexp_replace(F.regexp_extract(c, EXP_FORM, 3), "0+$", "")
    exp = F.regexp_extract(c, EXP_FORM, 4).try_cast("int")
    digits = F.concat(head, tail)
    n = F.length(digits)
    point = exp + 1  # digits before the point
    big = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - n, F.lit(0))), F.lit(".0"))
    mid = F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                   F.substring(digits, point + 1, F.lit(1 << 20)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    plain = F.when(point >= n, big).when(point <= 0, small).otherwise(mid)
    return F.when(m != "", F.concat(sign, plain)).otherwise(c)
