"""The dump conversion against a row-by-row Python statement of its rules."""

import os
from decimal import Decimal

import pytest

from reelmart.plans import catalog
from reelmart.sources import product_dump as pd_src
from tests import brute


def _dump_rows(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "product_dump.parquet"))
    return df, [(r.line_no, r.line) for r in df.collect()]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_catalog_etl_matches_rules(spark, sf_dir, odd_dir, which):
    df, rows = _dump_rows(spark, sf_dir if which == "sf" else odd_dir)
    expected = brute.catalog_etl(rows)
    got = {r.asin: r for r in catalog.catalog_etl(df).collect()}
    assert set(got) == set(expected)
    for asin, e in expected.items():
        g = got[asin]
        assert (g.category, g.title, g.imUrl, g.line_no) == (e["category"], e["title"], e["imUrl"], e["line_no"])
        assert g.price == e["price"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rejects_partition_the_dump(spark, sf_dir, odd_dir, which):
    df, rows = _dump_rows(spark, sf_dir if which == "sf" else odd_dir)
    expected = brute.rejects(rows)
    got = {r.line_no: r.reason for r in catalog.catalog_etl_rejects(df).collect()}
    assert got == expected
    complete = {n for n, line in rows if brute.classify_line(line)[0] is None}
    assert complete.isdisjoint(got) and complete | set(got) == {n for n, _ in rows}


def test_first_batch_counts_rejects_toward_the_cap(spark, sf_dir):
    df, rows = _dump_rows(spark, sf_dir)
    accepted = []
    for n, line in sorted(rows)[:20000]:
        reason, vals = brute.classify_line(line)
        if reason is None:
            accepted.append((vals["asin"], n))
        if len(accepted) == 25:
            break
    got = catalog.catalog_etl_first_batch(df).orderBy("pos").collect()
    assert [(r.asin, r.line_no) for r in got] == accepted
    assert [r.pos for r in got] == list(range(1, len(accepted) + 1))
    small = catalog.catalog_etl_first_batch(df, n=3, scan_cap=5).collect()
    limited = [a for a in accepted if a[1] in {n for n, _ in sorted(rows)[:5]}][:3]
    assert sorted((r.asin, r.line_no) for r in small) == sorted(limited)


# Invented records covering each reject reason and the cleaning rules.
EDGE_LINES = [
    "{'n':0,'asin':'0001','title':'Lamp','price':58,'imUrl':'u1','categories':[['Root'],['Home','Light & Power']]}",
    "{'n':1,'asin':'0002','title':'Cord','imUrl':'u2','categories':[['Root'],['Home','Cables']]}",
    "{'n':2,'asin':'0003','title':'Plug','price':3.5,'imUrl':'u3','categories':[['Root','Cables']]}",
    "{'n':3,'asin':'0004','title':'Disc','price':'2.50','imUrl':'u4','categories':[['Root'],['Music','R&B']]}",
    "{'n':4,'asin':'0005','title':'Hub','price':'n/a','imUrl':'u5','categories':[['Root'],['Home','Cables']]}",
    "{'n':5,'asin':'0006','title':None,'price':1.0,'imUrl':'u6','categories':[['Root'],['Home','Cables']]}",
    "{'n':6,'asin':'0007','title':'Fan','price':9.99,'imUrl':'u7','categories':[['Root'],['Home','Air  &  Heat']]}",
    "{'n':7,'asin':u'0008','title':\"Bob's\",'price':' 12.50 ','imUrl':'u8','categories':[['R'],['H','X',],]}",
    "{'n':8,'asin':'0009','title':'Trunc','price':1.0,'imUrl':'u9','categ",
    "",
    "{'n':10,'asin':10,'title':'Num','price':1,'imUrl':'u','categories':[['R'],['H','X']]}",
    "{'n':11,'asin':'0012','title':'T','price':1,'categories':[['R'],['H','X']]}",
    "{'n':12,'asin':'0013','title':'T','price':1,'imUrl':'u','categories':[['R'],['H',5]]}",
]


def test_edge_records(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_LINES)), "line_no bigint, line string")
    got = {r.line_no: r for r in pd_src.classify_dump(df).collect()}
    assert got[0].reason is None and got[0].category == "Light Power" and got[0].price == Decimal(58)
    assert got[1].reason == "no_price"
    assert got[2].reason == "no_category"
    assert got[3].reason is None and got[3].category == "RB" and got[3].price == Decimal("2.5")
    assert got[4].reason == "bad_price"
    assert got[5].reason == "no_title"
    assert got[6].reason is None and got[6].category == "Air  Heat"
    assert got[7].reason is None and got[7].asin == "0008" and got[7].title == "Bob's"
    assert got[7].price == Decimal("12.5")
    assert got[8].reason == "unparsable"
    assert got[9].reason == "unparsable"
    assert got[10].reason == "no_asin"
    assert got[11].reason == "no_imurl"
    assert got[12].reason == "no_category"
    for n, line in enumerate(EDGE_LINES):
        assert got[n].reason == brute.classify_line(line)[0]


def test_duplicate_asins_and_in_degree(spark, sf_dir):
    df, rows = _dump_rows(spark, sf_dir)
    recs = [(n, line, brute.parse_literal(line)) for n, line in rows]
    recs = [(n, line, r) for n, line, r in recs if r is not None and isinstance(r.get("asin"), str)]
    by_asin = {}
    for n, line, r in recs:
        by_asin.setdefault(r["asin"], []).append((n, line, r))
    expected_dups = {a: (len(v), len({x[1] for x in v}), min(x[0] for x in v), max(x[0] for x in v))
                     for a, v in by_asin.items() if len(v) >= 2}
    got_dups = {r.asin: (r.lines, r.distinct_texts, r.first_line_no, r.last_line_no)
                for r in catalog.dump_duplicate_asins(df).collect()}
    assert got_dups == expected_dups
    indeg = {}
    for a, v in by_asin.items():
        latest = max(v, key=lambda x: x[0])[2]
        links = (latest.get("related") or {}).get("also_bought") or []
        for t in {x for x in links if isinstance(x, str) and x != a}:
            indeg[t] = indeg.get(t, 0) + 1
    got = {r.asin: r.sources for r in catalog.also_bought_in_degree(df).collect()}
    assert got == indeg


def test_refresh_replaces_whole_rows(spark, sf_dir):
    df, rows = _dump_rows(spark, sf_dir)
    cat = spark.read.parquet(os.path.join(sf_dir, "catalog_items.parquet"))
    converted = brute.catalog_etl(rows)
    out = {r.asin: r for r in catalog.refresh_catalog_from_dump(df, cat).collect()}
    base = {r.asin: r for r in cat.collect()}
    assert set(out) == set(base) | set(converted)
    for a, r in out.items():
        if a in converted:
            assert r.source == "dump" and r.title == converted[a]["title"] and r.price == converted[a]["price"]
        else:
            assert r.source == "catalog" and r.title == base[a].title and r.price == base[a].price


def test_reject_reason_counts(spark, sf_dir):
    df, rows = _dump_rows(spark, sf_dir)
    counts = {}
    for _, line in rows:
        r = brute.classify_line(line)[0]
        counts[r] = counts.get(r, 0) + 1
    got = {r.reason: (r.lines, r.share) for r in catalog.dump_reject_reason_counts(df).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    assert abs(sum(v[1] for v in got.values()) - 1) < 1e-9


def test_links_are_strings_only(spark):
    # Invented records: a numeric entry, a repeat, a self link and a missing list.
    lines = ["{'asin': 'A', 'related': {'also_bought': ['B', 'B', 7, 'A', None, ['C']]}}",
             "{'asin': 'B', 'related': {'also_bought': ['A']}}",
             "{'asin': 'C'}",
             "{'asin': 'D', 'related': {'also_bought': 'A'}}"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    got = {r.asin: r.sources for r in catalog.also_bought_in_degree(df).collect()}
    assert got == {"A": 1, "B": 1}


def test_first_batch_limits_on_edge_records(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_LINES[:7])), "line_no bigint, line string")
    two = catalog.catalog_etl_first_batch(df, n=2).orderBy("pos").collect()
    assert [(r.asin, r.pos) for r in two] == [("0001", 1), ("0004", 2)]
    capped = catalog.catalog_etl_first_batch(df, n=25, scan_cap=3).collect()
    assert [r.asin for r in capped] == ["0001"]
