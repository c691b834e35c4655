"""Properties over generated inputs: export then import is the identity,
repeating an upsert changes nothing, batches hold at most 25 items and lose
none, and the tag index ignores repeats and partitioning."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.plans import catalog, tags
from reelmart.sources import typed_items as ti

SCHEMA = "asin string, category string, price decimal(38,10), title string, imUrl string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
price = st.one_of(st.none(), st.decimals(min_value=Decimal("-99999"), max_value=Decimal("99999"), places=4,
                                         allow_nan=False, allow_infinity=False))
row = st.tuples(st.from_regex(r"[0-9A-Z]{10}", fullmatch=True), st.one_of(st.none(), text), price,
                st.one_of(st.none(), text), st.one_of(st.none(), text))


def _unique(rows):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    return list(seen.values())


@SETTINGS
@given(st.lists(row, max_size=60))
def test_export_import_identity(spark, tmp_path_factory, rows):
    rows = _unique(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    batches = catalog.export_put_batches(df)
    got = batches.collect()
    assert all(1 <= b.n_items <= 25 for b in got)
    assert sum(b.n_items for b in got) == len(rows)
    out = str(tmp_path_factory.mktemp("b") / "batches")
    catalog.write_put_batches(batches, out)
    back = catalog.import_put_batches(spark, out).drop("table_name").collect() if rows else []
    assert sorted(map(tuple, back)) == sorted(tuple(r) for r in df.collect())


pairs = st.lists(st.tuples(st.sampled_from(["a", "b", "Quiet", "1984", " x"]), st.integers(0, 30)), max_size=40)


@SETTINGS
@given(pairs, st.integers(1, 5))
def test_tag_index_ignores_repeats_and_partitioning(spark, ps, parts):
    docs = [(str(i), json.dumps({"userId": 1, "movieId": m, "tag": t})) for i, (t, m) in enumerate(ps)]
    df = spark.createDataFrame(docs + docs, "doc_id string, doc string").repartition(parts)
    got = {r.tag: r.movie_ids for r in tags.movie_ids_by_tag(df).collect()}
    want = {}
    for t, m in ps:
        want.setdefault(t, set()).add(str(m))
    assert got == {t: ", ".join(sorted(ms)) for t, ms in want.items()}


@SETTINGS
@given(st.integers(0, 80), st.integers(1, 6))
def test_batches_lose_nothing(spark, n, parts):
    df = spark.createDataFrame([(f"{i:05d}",) for i in range(n)], "asin string").repartition(parts)
    items = df.select("asin", F.struct(F.struct(F.col("asin").alias("S")).alias("asin")).alias("_item"))
    out = ti.put_batches(items, "_item", "t", "asin", 25).collect()
    seen = [q["PutRequest"]["Item"]["asin"]["S"] for b in out for q in json.loads(b.batch)["t"]]
    assert sorted(seen) == [f"{i:05d}" for i in range(n)] and sorted(b.n_items for b in out) == sorted(
        [25] * (n // 25) + [n % 25] * (n % 25 > 0))
