"""The title index, repaired lookups, catalog puts and the category tree against
row-by-row statements of their rules."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from reelmart.plans import catalog, catalog_sync, product_search
from tests import brute
from tests.conftest import as_multiset, duck_for

CATALOG = "asin string, category string, price decimal(38,10), title string, imUrl string"


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_search_index(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = product_search.product_search_index_job(spark, path)
    want = duck_for(path).sql(product_search.PRODUCT_SEARCH_INDEX_SQL)
    assert found.columns == want.columns
    assert as_multiset(found.collect()) == as_multiset(want.fetchall())


def test_words_of_any_script_and_search(spark):
    titles = {"a": "Café café, CAFÉ!", "b": "İstanbul x2٤ &amp; ΟΔΟΣ", "c": "--- ...", "d": None,
              "e": "cable x2", "f": "Cable, cable"}
    index = product_search.product_search_index(spark.createDataFrame([(k, None, None, t, None) for k, t in titles.items()], CATALOG))
    want = {k: Counter(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t or "")) for k, t in titles.items()}
    assert {(r.asin, r.word): r.occurrences for r in index.collect()} == {(k, w): n for k, own in want.items() for w, n in own.items()}
    assert [r.asin for r in product_search.search(index, "X2 -- CABLE").collect()] == ["e", "f"]
    assert not product_search.search(index, "...").collect()


def plain(key, is_asin):
    key = regex.sub(r"\p{White_Space}+", " ", regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", key)).lower()
    return key.lstrip("0") if is_asin else key


def test_lookup_repairs_of_odd_spellings(spark):
    # Invented keys: wide spaces, zeros alone, accents that must match.
    items = spark.createDataFrame([("000", "Été  A", None, None, None), ("00aB", "ete a", None, None, None),
                                   ("0Ab", None, None, None, None)], CATALOG)
    asked = [("get_item", "asin", "0"), ("get_item", "asin", "　AB\u0085"), ("query_by_category", "category", "été a "),
             ("query_by_category", "category", "0ete a"), ("query_by_asin", "asin", "")]
    events = spark.createDataFrame([(i, f, json.dumps({m: v})) for i, (f, m, v) in enumerate(asked)],
                                   "event_id long, function_name string, event string")
    found = {(r.function_name, r.value): r.suggestions for r in product_search.lookup_repairs(events, items).collect()}
    assert list(map(found.get, [(f, v) for f, _, v in asked])) == [["000"], ["00aB", "0Ab"], ["Été  A"], [], ["000"]]


def test_catalog_puts(spark, sf_dir, tmp_path):
    dump, items = table(spark, sf_dir, "product_dump"), table(spark, sf_dir, "catalog_items")
    clean = catalog.catalog_etl(dump).select(catalog.CATALOG_COLUMNS).collect()
    stored = {r.asin: r for r in items.collect()}
    want = []
    for r in clean:
        changed = [c for c in ("category", "imUrl", "price", "title") if r.asin not in stored or stored[r.asin][c] != r[c]]
        if changed:
            want.append((r.asin, "replace" if r.asin in stored else "insert", changed, r.category, r.price, r.title, r.imUrl))
    puts = catalog_sync.write_catalog_sync(dump, items, str(tmp_path / "batches"))
    assert {w[1] for w in want} == {"insert", "replace"} and as_multiset(puts.collect()) == as_multiset(want)
    sizes = [len(b["shop-electronics"]) for b in map(json.loads, (r.value for r in spark.read.text(str(tmp_path / "batches")).collect()))]
    assert max(sizes) == 25 and sum(sizes) == len(want)
    # With these puts applied the table is in line: nothing is left to send.
    sent = catalog.import_put_batches(spark, str(tmp_path / "batches")).select(catalog.CATALOG_COLUMNS)
    updated = items.join(sent, "asin", "left_anti").select(sent.columns).union(sent)
    refreshed = catalog.refresh_catalog_from_dump(dump, items).select(sent.columns)
    assert as_multiset(updated.collect()) == as_multiset(refreshed.collect())
    assert catalog_sync.catalog_sync_puts(dump, updated).isEmpty()


def tree(lines):
    latest = {}
    for number, line in sorted(lines):
        rec = brute.parse_literal(line)
        if rec and isinstance(rec.get("asin"), str):
            latest[rec["asin"]] = rec
    products, prices = Counter(), defaultdict(list)
    for rec in latest.values():
        nodes, paths = set(), rec.get("categories")
        for path in paths if isinstance(paths, (list, tuple)) else ():
            names = []
            for name in path if isinstance(path, (list, tuple)) else ():
                if not isinstance(name, str):
                    break
                names.append(name)
                nodes.add(" > ".join(names))
        price = brute.price_value(rec.get("price"))
        for node in nodes:
            products[node] += 1
            prices[node] += [price] if price is not None else []
    return {n: (k, len(prices[n]), min(prices[n], default=None), max(prices[n], default=None),
                float(math.fsum(prices[n]) / len(prices[n])) if prices[n] else None) for n, k in products.items()}


def test_category_tree(spark, sf_dir, odd_dir):
    # Invented records with broken paths.
    odd = ["{'asin': 'a', 'categories': [['X', 'Y & z', 3, 'W'], 'X', ['X', 'Y & z'], [], [None, 'Q'], {'X': 1}], 'price': ' 2.50 '}",
           "{'asin': 'b', 'categories': 'X', 'price': 1}", "{'asin': 'c', 'price': 1}", "{'asin': 'd', 'categories': [['X'], ['V', '']]}",
           "{'asin': 'b', 'categories': [('X', 'Y & z')], 'price': 'free'}", "{'asin': 5, 'categories': [['X']]}", "no record",
           "{'asin': 'e', 'categories': None}", "{'asin': 'f', 'categories': [None, [['X']], ['X > Y'], ['X', 'Y']], 'price': 0}"]
    for dump in (spark.createDataFrame(list(enumerate(odd)), "line_no long, line string"), table(spark, sf_dir, "product_dump"),
                 table(spark, odd_dir, "product_dump")):
        found = {r.path: tuple(r)[1:] for r in catalog_sync.category_tree_summary(dump).collect()}
        want = tree([tuple(r) for r in dump.select("line_no", "line").collect()])
        assert found.keys() == want.keys()
        assert all(found[n][:4] == want[n][:4] and found[n][4] == pytest.approx(want[n][4]) for n in want)
