"""Inputs at the edges of the text formats. All are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from reelmart.functions.text import int_or_null, json_object
from reelmart.operators.graph import bipartite_components
from reelmart.sources.movie_lines import parse_csv
from reelmart.sources.product_dump import parse_dump_lines
from reelmart.sources.typed_items import all_number_texts, attributes, m_map, number_text_ok, typed_value_ok


def column(spark, values, expression):
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(expression(F.col("v")).alias("r"))
    return [r.r for r in rows.collect()]


def test_csv_reads_very_long_quoted_titles_and_empty_first_fields(spark):
    long_title = "a, b" * 25_000
    lines = spark.createDataFrame([(f'1,"{long_title}",Drama',), (",Title,Drama",), ('3,"say ""hi""",',)], "line string")
    assert [tuple(r) for r in parse_csv(lines).collect()] == [
        (1, long_title, "Drama"), (None, "Title", "Drama"), (3, 'say "hi"', "")]


def test_a_final_line_break_is_no_end(spark):
    assert column(spark, ["123", "123\r", "123\n"], int_or_null) == [123, None, None]
    assert column(spark, ["58", "58\n"], number_text_ok) == [True, False]


def test_text_after_an_object_is_rejected(spark):
    texts = ['{"a": 1}', '\n {"a": 1} ', '{"a": 1, "a": 2}', '{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1',
             '{"a": 1}], "x": [1', '{"a": 1}], "v": [{"a": 2}', '{"a": 1}], "end": 1} more', "{'a': 1}", "[1]", "null", None]
    for read in (lambda c: attributes(c)["a"], lambda c: json_object(c, "struct<a: string>")["a"]):
        assert column(spark, texts, read) == ["1", "1", "2"] + [None] * 11


def test_dump_lines_end_with_the_record(spark):
    lines = ["{'asin': '1'}", " {'asin': '1'} ", "{'asin': '1'} junk", "{'asin': '1'}{'b': 1}", "{'asin': '1'}], 'v': [1"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    found = parse_dump_lines(rows).select("line_no", F.try_variant_get("rec", "$.asin", "string").alias("asin")).collect()
    assert [r.asin for r in sorted(found)] == ["1", "1", None, None, None]


def test_feature_texts_may_hold_any_line_separator(spark):
    item = '{"id":{"S":"1"},"features":{"M":{"colour":{"S":"dark\u2028blue\u0085"}}}}'
    assert column(spark, [item], lambda c: m_map(attributes(c)["features"])["colour"]) == ['{"S":"dark\u2028blue\u0085"}']


def nested(value, depth):
    return value if not depth else '{"M":{"k":%s}}' % nested(value, depth - 1)


@pytest.mark.parametrize("depth", [0, 1, 2, 5, 9])
def test_typed_values_at_any_depth(spark, depth):
    items = ['{"x":%s}' % nested(v, depth) for v in ('{"N":"5"}', '{"S":"# { \\" }"}', '{"N":5}', '"#"', '{"M":{}}')]
    assert column(spark, items, lambda c: typed_value_ok(attributes(c)["x"])) == [True, True, False, False, True]
    assert column(spark, ['{"x":%s,"y":{"N":"abc"}}' % nested('{"N":"5"}', depth)],
                  lambda c: all_number_texts(attributes(c))) == [["5", "abc"]]


def test_unfinished_groups_raise(spark):
    chain = spark.createDataFrame([(i, j) for i in range(30) for j in (i, i + 1)], "l int, r int")
    with pytest.raises(RuntimeError):
        bipartite_components(chain, "l", "r", max_iter=1)


# Invented titles, as written in a dump line and as read.
LITERALS = [
    (r"'a	b'", "a\tb"),
    (r"'\U0001f600 \u00e9 \xe9'", "\U0001f600 \u00e9 \u00e9"),
    (r"'x\0y\a\v\1012'", "x\0y\a\vA2"),
    (r''''one' u' two' "'s"''', "one two's"),
    (r"'a\\\\n \d \/ \" \' \n'", "a\\\\n \\d \\/ \" ' \n"),
    (r"' ' ' '", "  "),
    (r"'old', 'title': 'new'", "new"),
    (r"'t', 7: 'x', -1.5: [1,], None: {'a': 1,}, True: ()", "t"),
    ("'tab after \\\t'", "tab after \\\t"),
    (r"'cut \x4'", None),
    (r"'t', 'l': [,]", None),
    (r"'t', 'l': [1,,]", None),
    (r"'t', 'l': 'a' 5", None),
]


def test_python_literals(spark):
    rows = [(i, f"{{'title': {text}}}") for i, (text, _) in enumerate(LITERALS)]
    parsed = parse_dump_lines(spark.createDataFrame(rows, "line_no int, line string"))
    found = {r.line_no: r.title for r in parsed.select(
        "line_no", F.try_variant_get("rec", "$.title", "string").alias("title")).collect()}
    assert found == {i: title for i, (_, title) in enumerate(LITERALS)}
