"""User tag documents exported from a document store, one JSON object each.

Members are read as text with a declared partial schema: a string as is
(escapes decoded), an integer in plain digits, another number in its shortest
decimal form with at least one fractional digit, anything else as compact JSON.
So the number 1984 and the string "1984" are the same tag, while the movie ids
"11" and 11.0 stay different."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import EXP_FORM, json_number_text, json_object
from reelmart.functions.barrier import parse_once
from reelmart.sources.tables import spread_for_parsing

DOC_SCHEMA = "userId: string, movieId: string, tag: string, timestamp: string"


def _member_text(doc: Column, parsed: Column, name: str) -> Column:
    raw = parsed[name]
    # Only a number in exponent form needs rewriting; a string that merely
    # looks like one is kept, which the typed re-read tells apart.
    is_number = F.from_json(doc, f"`{name}` double")[name].isNotNull()
    return F.when(raw.rlike(EXP_FORM) & is_number, json_number_text(raw)).otherwise(raw)


def numeric_member(doc, name: str) -> Column:
    """The member as a number when it is a JSON number, else NULL (a numeric
    string such as "37" gives NULL)."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.from_json(d, f"`{name}` double")[name]


def parse_tag_docs(docs: DataFrame, doc_col: str = "doc", user_below: float | None = None) -> DataFrame:
    """Columns doc_id, user_id, movie_id, tag, ts (all text, NULL when absent
    or null). Documents that are not JSON objects give NULLs everywhere.

    ``user_below`` keeps only documents whose userId is a JSON number below it,
    applied while reading the source, before anything else touches the rows."""
    doc = F.col(doc_col)
    docs = spread_for_parsing(docs)
    if user_below is not None:
        docs = docs.where(numeric_member(doc, "userId") < F.lit(user_below))
    with_parsed = parse_once(docs, _p=json_object(doc, f"struct<{DOC_SCHEMA}>"))
    parsed = F.col("_p")
    others = [c for c in docs.columns if c != doc_col]
    return with_parsed.select(
        *others,
        _member_text(doc, parsed, "userId").alias("user_id"),
        _member_text(doc, parsed, "movieId").alias("movie_id"),
        _member_text(doc, parsed, "tag").alias("tag"),
        _member_text(doc, parsed, "timestamp").alias("ts"))


def tag_movie_rows(docs: DataFrame, doc_col: str = "doc", user_below: float | None = None) -> DataFrame:
    """(tag, movie_id) of every document that has both, repeats kept.

    A typed collection has the columns ``userId``, ``movieId`` and ``tag`` in place
    of a document's text; the condition on the user then reaches its scan."""
    if doc_col not in docs.columns:
        docs = docs if user_below is None else docs.where(F.col("userId") < user_below)
        rows = docs.select("tag", F.col("movieId").cast("string").alias("movie_id"))
    else:
        rows = parse_tag_docs(docs.select(doc_col), doc_col, user_below).select("tag", "movie_id")
    return rows.where(F.col("tag").isNotNull() & F.col("movie_id").isNotNull())
