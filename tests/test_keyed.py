"""Put validation, whole-item upserts, typed items and put batches."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.operators.keyed import KeySpec, range_condition, upsert
from reelmart.plans import catalog
from tests import brute


def _puts(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "put_requests.parquet"))
    return df, [(r.request_id, r.table_name, r.item) for r in df.collect()]


# Invented put requests for each reason.
EDGE_PUTS = [
    (1, "other-table", '{"asin":{"S":"1"}}'),
    (2, "shop-electronics", '{"asin":{"S":"1"}'),
    (3, "shop-electronics", '{"asin":{"S":"1"},"price":{"S":"3"}}'),
    (4, "shop-electronics", '{"asin":{"S":""}}'),
    (5, "shop-electronics", '{"asin":{"S":"1"},"price":{"N":"abc"}}'),
    (6, "shop-electronics", '{"asin":{"S":"1"},"price":{"N":"1.2500"},"color":{"S":"red"}}'),
    (7, "song-catalog", '{"Artist":{"S":"A"}}'),
    (8, "featured-goods", '{"id":{"S":"007"},"features":{"M":{"os":{"S":"v1"},"n":{"N":"1x"}}}}'),
    (9, "featured-goods", '{"id":{"S":"008"},"features":{"M":{"os":{"X":"v1"}}}}'),
    (10, "shop-electronics", '{"asin":{"S":"1"},"title":{"S":1}}'),
    (11, "shop-electronics", '[1]'),
    (12, "shop-electronics", '{"asin":{"S":"1"},"price":{"N":"12345678901234567890123456789"}}'),
]


def test_key_conditions_and_order(spark):
    # Invented keyed products: ties on price, a zero and a NULL price.
    items = spark.createDataFrame([
        ("01", "A", Decimal(15), "Lamp", "u1"), ("02", "A", Decimal(0), "Flyer", "u2"),
        ("03", "A", Decimal("9.5"), "Café <mug>", "u3"), ("04", "A", Decimal(100), "Desk", "u4"),
        ("05", "A", Decimal("9.5"), "Cup", "u5"), ("06", "A", None, "Draft", "u6")],
        "asin string, category string, price decimal(38,10), title string, imUrl string")
    above = range_condition(items, "category", "A", "price", ">", 0).orderBy("price", "asin")
    assert [r.asin for r in above.collect()] == ["03", "05", "01", "04"]
    at_most = catalog.category_price_at_most(items, "A", 15).orderBy("pos").collect()
    assert [r.asin for r in at_most] == ["02", "03", "05", "01"] and [r.pos for r in at_most] == [1, 2, 3, 4]
    assert [r.asin for r in catalog.build_category_price_index(items).collect()].count("06") == 0
    keys = KeySpec("asin")
    assert keys.columns == ["asin"]
    merged = upsert(items, items.where("asin = '01'").withColumn("title", F.lit("New")), ["asin"])
    assert merged.count() == 6 and merged.where("asin = '01'").first().title == "New"


def test_export_import_round_trip(spark, sf_dir, tmp_path):
    cat = spark.read.parquet(os.path.join(sf_dir, "catalog_items.parquet"))
    items = {r.asin: json.loads(r.item) for r in catalog.export_typed_items(cat).collect()}
    for r in cat.collect():
        it = items[r.asin]
        for a in ["asin", "category", "title", "imUrl"]:
            assert it.get(a) == ({"S": getattr(r, a)} if getattr(r, a) is not None else None)
        assert it.get("price") == ({"N": brute.plain_decimal(r.price)} if r.price is not None else None)
    batches = catalog.export_put_batches(cat)
    rows = batches.collect()
    seen = []
    for b in rows:
        doc = json.loads(b.batch)
        reqs = doc["shop-electronics"]
        assert 1 <= b.n_items <= 25 and len(reqs) == b.n_items
        seen += [q["PutRequest"]["Item"]["asin"]["S"] for q in reqs]
    assert sorted(seen) == sorted(items)
    out = str(tmp_path / "batches")
    catalog.write_put_batches(batches, out)
    back = catalog.import_put_batches(spark, out)
    cols = ["asin", "category", "price", "title", "imUrl"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, cat.select(*cols).collect()))
    assert {r.table_name for r in back.select("table_name").distinct().collect()} == {"shop-electronics"}
    # A single pretty-printed batch document is read too.
    pretty = tmp_path / "pretty"
    pretty.mkdir()
    (pretty / "one.json").write_text(json.dumps(json.loads(rows[0].batch), indent=2))
    doc = catalog.import_put_batches(spark, str(pretty), layout="auto").collect()
    assert len(doc) == rows[0].n_items


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (25, 1), (26, 2)])
def test_batch_sizes(spark, n, batches):
    from reelmart.sources import typed_items as ti
    df = spark.createDataFrame([(f"{i:04d}",) for i in range(n)], "asin string")
    items = df.select("asin", F.struct(F.struct(F.col("asin").alias("S")).alias("asin")).alias("_item"))
    out = ti.put_batches(items, "_item", "t", "asin", 25).collect()
    assert len(out) == batches and sum(b.n_items for b in out) == n


def test_generic_put_items_and_index_order(spark):
    from reelmart.operators.keyed import order_by_range_key, put_items
    from reelmart.sources.typed_items import import_typed_items
    base = spark.createDataFrame([("a", "s1", "x"), ("b", "s2", "y")], "Artist string, SongTitle string, Album string")
    puts = spark.createDataFrame([(1, "a", "s1", "old"), (3, "a", "s1", None), (2, "c", "s3", "z")],
                                 "seq bigint, Artist string, SongTitle string, Album string")
    out = {(r.Artist, r.SongTitle): r.Album for r in
           put_items(base, puts, KeySpec("Artist", "SongTitle"), "seq").collect()}
    assert out == {("a", "s1"): None, ("b", "s2"): "y", ("c", "s3"): "z"}
    bad = spark.createDataFrame([(1, None, "s", "q")], "seq bigint, Artist string, SongTitle string, Album string")
    with pytest.raises(Exception):
        put_items(base, bad, KeySpec("Artist", "SongTitle"), "seq").collect()
    # Invented featured items: map keys differ between kinds and keep their case.
    items = spark.createDataFrame([('{"id":{"S":"007"},"price":{"N":"58.0"},"features":{"M":{"os":{"S":"v1"}}}}',),
                                   ('{"id":{"S":"008"},"price":{"N":"-1.5"},"features":{"M":{"ISBN":{"S":"0-00"}}}}',),
                                   ('{"id":{"S":"009"},"color":{"S":"red"}}',)], "item string")
    got = {r.id: r for r in import_typed_items(items, {"id": "S", "price": "N", "features": "M"}, extra=True).collect()}
    assert got["007"].price == Decimal(58) and got["007"].features == {"os": "v1"}
    assert got["008"].price == Decimal("-1.5") and got["008"].features == {"ISBN": "0-00"}
    assert got["009"].price is None and got["009"].features is None and got["009"].extra == {"color": "red"}
    rows = spark.createDataFrame([("2", "A", Decimal(5)), ("1", "A", Decimal(5)), ("3", "A", Decimal(1))],
                                 "asin string, category string, price decimal(38,10)")
    assert [r.asin for r in order_by_range_key(rows, KeySpec("asin"), "price").collect()] == ["3", "1", "2"]


def test_delimited_table_and_reader(spark, tmp_path):
    from reelmart.sources.movie_lines import create_delimited_table, read_delimited
    src = tmp_path / "movies.txt"
    # Invented movie lines with a quoted comma, a header and a \N field.
    src.write_text('movieId,title,genres\n1,"Harbor, The (1999)",Drama\n2, Spaced ,\\N\n', encoding="utf-8")
    raw = read_delimited(spark, str(src)).orderBy("line_no").collect()
    assert [(r.movieId, r.title, r.genres) for r in raw] == [(None, "title", "genres"), (1, '"Harbor', " The (1999)\""),
                                                             (2, " Spaced ", None)]
    csv = read_delimited(spark, str(src), mode="csv").orderBy("line_no").collect()
    assert [(r.movieId, r.title) for r in csv] == [(1, "Harbor, The (1999)"), (2, " Spaced ")]
    create_delimited_table(spark, "delim_t", "movieId INT, title STRING, genres STRING", location=str(tmp_path / "t"))
    spark.createDataFrame([(r.movieId, r.title, r.genres) for r in raw], "movieId int, title string, genres string") \
        .write.insertInto("delim_t", overwrite=True)
    back = sorted((r.movieId or 0, r.title, r.genres) for r in spark.table("delim_t").collect())
    assert back == sorted((r.movieId or 0, r.title, r.genres) for r in raw)
    spark.sql("DROP TABLE delim_t")
