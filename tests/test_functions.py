"""Column expressions on small invented values."""


import pytest
from pyspark.sql import functions as F

from reelmart.functions import text as T
from reelmart.operators.aggregates import counts_ranked, with_position


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("line,field", [
    ("1,Title,Drama|Comedy", "Drama|Comedy"),
    ('2,"Harbor, The",Drama', "Drama"),
    ("5,Untagged,", "Untagged"),
    ("5,Untagged,,,", "Untagged"),
    ("no commas", "no commas"),
    ("", ""),
])
def test_last_field(spark, line, field):
    assert _one(spark, lambda c: T.last_field(c), line) == field


@pytest.mark.parametrize("field,tokens", [
    ("a|b", ["a", "b"]), ("a||b", ["a", "", "b"]), ("a|b|", ["a", "b"]), ("|||", []), ("", [""]),
    ("Drama\r", ["Drama\r"]), ("|a", ["", "a"]),
])
def test_split_drop_trailing(spark, field, tokens):
    assert _one(spark, lambda c: T.split_drop_trailing(c, "|"), field) == tokens


@pytest.mark.parametrize("value,text", [
    ("58.0000000000", "58"), ("1.8000000000", "1.8"), ("-1.5000000000", "-1.5"), ("0E-10", "0"),
    ("0.0000000001", "0.0000000001"), ("100.0000000000", "100"),
])
def test_decimal_plain_text(spark, value, text):
    assert _one(spark, lambda c: T.decimal_plain_text(c.cast("decimal(38,10)")), value) == text


def test_html_escape_once(spark):
    assert _one(spark, T.html_escape, 'a & b <c> "d" &amp;') == "a &amp; b &lt;c&gt; &quot;d&quot; &amp;amp;"


@pytest.mark.parametrize("value,text", [
    ("1.0E7", "10000000.0"), ("1.2345E2", "123.45"), ("1.0E-4", "0.0001"), ("-2.5E10", "-25000000000.0"),
    ("21.0", "21.0"), ("abc", "abc"),
])
def test_json_number_text(spark, value, text):
    assert _one(spark, T.json_number_text, value) == text


@pytest.mark.parametrize("value,out", [("12", 12), ("+7", 7), ("-3", -3), (" 1", None), ("1.0", None),
                                       ("99999999999", None), ("", None)])
def test_int_or_null(spark, value, out):
    assert _one(spark, T.int_or_null, value) == out


def test_positions_are_dense_and_ordered(spark):
    rows = [(f"k{i:03d}", i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(5)
    got = with_position(df, [F.col("n").asc(), F.col("k").asc()]).collect()
    ordered = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, 201))
    assert [(r.n, r.k) for r in ordered] == sorted((n, k) for k, n in rows)
    ranked = counts_ranked(spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "t string"), "t", "c")
    assert sorted((r.pos, r.t, r.c) for r in ranked.collect()) == [(1, "a", 1), (2, "c", 1), (3, "b", 2)]
