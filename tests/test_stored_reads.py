"""Reading written collections, indexes and tables: the same rows as without
them, from less of the files."""

import os
import re
from collections import defaultdict
from decimal import Decimal

from reelmart.plans import catalog, tags
from reelmart.sources.tag_docs import parse_tag_docs
from tests.conftest import as_multiset


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tag_index_of_a_typed_collection_filters_at_the_scan(spark, sf_dir):
    path = os.path.join(sf_dir, "user_tags.parquet")
    index = tags.movie_ids_by_tag(tags.read_tag_collection(spark, path), user_below=100)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(userId,100\)", plan_of(index))
    want = tags.staff_tag_agreement(spark.read.parquet(path)).select("tag", "movie_ids")
    assert as_multiset(index.collect()) == as_multiset(want.collect())


def test_price_query_opens_few_index_files(spark, sf_dir, tmp_path):
    items = spark.read.parquet(os.path.join(sf_dir, "catalog_items.parquet"))
    path = str(tmp_path / "index")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, however small
    try:
        catalog.write_category_price_index(catalog.build_category_price_index(items), path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    whole = catalog.read_category_price_index(spark, path)
    names = [r.category for r in items.select("category").where("category is not null").distinct().collect()]
    opened = 0
    for name in [*names[:3], "no such category"]:
        for bound in (Decimal("15"), Decimal("0.5")):
            found = catalog.read_category_price_index(spark, path, name, bound)
            opened += len(found.inputFiles())
            want = items.where((items.category == name) & (items.price <= bound)).select(*whole.columns)
            assert as_multiset(found.collect()) == as_multiset(want.collect())
    assert opened < 8 * len(whole.inputFiles()) / 2


def test_tag_spellings_merge(spark, sf_dir, odd_dir):
    # Made-up tags with white space and letters beyond ASCII.
    odd = ["Sci  Fi", "sci fi", "SCI FI ", " sci fi", "ÉTÉ", "été", "Ete", "x​x", "\u0085", ""]
    made_up = spark.createDataFrame([(str(i % 7), '{"movieId":%d,"tag":"%s"}' % (i % 4, t)) for i, t in enumerate(odd * 2)],
                                    "doc_id string, doc string")
    space = re.compile("[\t-\r \u0085   -     　]+")
    for docs in (made_up, *(spark.read.parquet(os.path.join(d, "tag_docs.parquet")) for d in (sf_dir, odd_dir))):
        merged = defaultdict(lambda: defaultdict(set))
        movies = defaultdict(set)
        for r in parse_tag_docs(docs).where("tag is not null and movie_id is not null").collect():
            plain = space.sub(" ", space.sub(" ", r.tag).strip(" ")).lower()
            merged[plain][r.tag].add(r.doc_id)
            movies[plain].add(r.movie_id)
        want = [(min(own, key=lambda t: (-len(own[t]), t)), sorted(own), len(set().union(*own.values())), sorted(movies[plain]))
                for plain, own in merged.items()]
        assert as_multiset(tags.merge_tag_spellings(docs).collect()) == as_multiset(want)
