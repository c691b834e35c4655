"""Sketch error bounds, graph results against plain-Python versions, and the
quality of the learned models on held-out rows."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from reelmart.plans import analytics, catalog, tags
from reelmart.sources import tag_docs as td


def test_distinct_sketches_within_five_percent(spark, sf_dir):
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    exact = {x.movieId: x.n for x in r.groupBy("movieId").agg(F.count_distinct("userId").alias("n")).collect()}
    got = {x.movieId: x.approx_users for x in analytics.approx_distinct_raters_per_movie(r).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    docs = spark.read.parquet(os.path.join(sf_dir, "tag_docs.parquet"))
    p = td.parse_tag_docs(docs).where("tag is not null and user_id is not null")
    exact_t = {x.tag: x.n for x in p.groupBy("tag").agg(F.count_distinct("user_id").alias("n")).collect()}
    got_t = {x.tag: x.approx_users for x in analytics.approx_distinct_taggers_per_tag(docs).collect()}
    assert set(got_t) == set(exact_t) and all(abs(got_t[k] - v) <= 0.05 * v for k, v in exact_t.items())


def test_quantiles_rank_error(spark, sf_dir):
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    values = defaultdict(list)
    for x in r.where("rating is not null").collect():
        values[x.movieId].append(x.rating)
    for row in analytics.approx_rating_quantiles(r).collect():
        vs = sorted(values[row.movieId])
        n = len(vs)
        assert row.n == n and row.q25 <= row.q50 <= row.q75
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "tag_docs.parquet"))
    p = td.parse_tag_docs(docs).where("tag is not null")
    n = p.count()
    exact = {x.tag: x["count"] for x in p.groupBy("tag").count().collect()}
    got = {x.tag: x.approx_docs for x in analytics.approx_top_tags(docs).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[t] >= 0.009 * n and abs(c - exact[t]) <= 0.001 * n for t, c in got.items())


def test_audit_sample_is_reproducible_and_capped(spark, sf_dir):
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    a = analytics.sampled_rating_audit(r).collect()
    b = analytics.sampled_rating_audit(r.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per = defaultdict(int)
    for x in a:
        per[x.movieId] += 1
        assert per[x.movieId] <= 20
    sizes = {x.movieId: x["count"] for x in r.groupBy("movieId").count().collect()}
    assert all(per[m] == min(20, s) for m, s in sizes.items())


def test_pagerank_matches_power_iteration(spark, sf_dir):
    dump = spark.read.parquet(os.path.join(sf_dir, "product_dump.parquet"))
    edges = [(x.src, x.dst) for x in catalog.also_bought_edges(dump).collect()]
    recs = {x.asin for x in catalog.pd_src.parsable_records(dump).select("asin").collect()}
    nodes = sorted(recs | {d for _, d in edges})
    n = len(nodes)
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for s, ds in out.items():
            for d in ds:
                new[d] += 0.85 * rank[s] / len(ds)
        rank = new
    got = {x.asin: x.rank for x in analytics.also_bought_rank(dump).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[v] - rank[v]) <= 1e-3 * rank[v] for v in nodes)


def test_components_match_union_find(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "tag_docs.parquet"))
    pairs = [(x.tag, x.movie_id) for x in tags.tag_movie_pairs(docs).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_tag = defaultdict(list)
    for t, m in pairs:
        by_tag[t].append(m)
        find(m)
    for ms in by_tag.values():
        for m in ms[1:]:
            parent[find(m)] = find(ms[0])
    groups = defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    expect = {}
    for ms in groups.values():
        for m in ms:
            expect[m] = (min(ms), len(ms))
    got = {x.movie_id: (x.group_id, x.group_size) for x in analytics.tag_linked_movie_groups(docs).collect()}
    assert got == expect
    # Invented chain: a-b share t1, b-c share t2, d is alone.
    tiny = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "d")],
                                 "tag string, movie_id string")
    from reelmart.operators.graph import bipartite_components
    lab = {x.movie_id: x.label for x in bipartite_components(tiny, "movie_id", "tag").collect()}
    assert lab == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_title_classifier_accuracy(spark, sf_dir):
    cat = spark.read.parquet(os.path.join(sf_dir, "catalog_items.parquet"))
    dump = spark.read.parquet(os.path.join(sf_dir, "product_dump.parquet"))
    pred = analytics.category_from_title(cat, dump)
    truth = catalog.catalog_etl(dump).select("asin", "category")
    joined = pred.join(truth, "asin").collect()
    labels = {x.category for x in cat.where("category is not null").select("category").distinct().collect()}
    assert len(joined) == truth.count()
    assert all(x.predicted in labels for x in joined)
    assert sum(x.predicted == x.category for x in joined) >= 0.8 * len(joined)


def _rmse(rows, mean=None):
    if mean is None:
        return math.sqrt(sum((x.rating - x.predicted) ** 2 for x in rows) / len(rows))
    return math.sqrt(sum((x.rating - mean) ** 2 for x in rows) / len(rows))


def test_factor_model_learns_planted_tastes(spark):
    # Invented ratings: two taste groups of users and of movies; a user rates
    # movies of its own group 4.5 and others 1.5, with a little noise.
    n_users, n_movies = 300, 120
    df = (spark.range(n_users * n_movies)
          .select((F.col("id") % n_users).cast("int").alias("userId"),
                  (F.col("id") / n_users).cast("int").alias("movieId"))
          .where(F.pmod(F.xxhash64("userId", "movieId"), F.lit(10)) < 4)
          .withColumn("same", (F.col("userId") % 2) == (F.col("movieId") % 2))
          .select("userId", "movieId",
                  (F.when(F.col("same"), 4.5).otherwise(1.5)
                   + (F.pmod(F.xxhash64("movieId", "userId"), F.lit(3)) - 1) * 0.5).alias("rating"),
                  F.lit(1_600_000_000).cast("long").alias("timestamp")))
    held = analytics.rating_factor_model(df).collect()
    mean = df.select(F.avg("rating")).first()[0]
    assert held and _rmse(held) < 0.6 * _rmse(held, mean)


def test_factor_model_on_ratings_stays_near_the_mean(spark, sf_dir):
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    held = analytics.rating_factor_model(r).collect()
    assert held
    from reelmart.plans.ratings import latest_ratings
    current = latest_ratings(r).where("rating between 0.5 and 5.0").collect()
    held_keys = {(x.userId, x.movieId) for x in held}
    train = [x.rating for x in current if (x.userId, x.movieId) not in held_keys]
    mean = sum(train) / len(train)
    # These ratings carry little structure; shrinkage keeps the model close to
    # the training mean rather than fitting noise.
    assert _rmse(held) < 1.02 * _rmse(held, mean)


def test_taste_clusters_cover_users(spark, sf_dir):
    r = spark.read.parquet(os.path.join(sf_dir, "user_ratings.parquet"))
    lines = spark.read.parquet(os.path.join(sf_dir, "movie_lines.parquet"))
    out = analytics.user_taste_clusters(r, lines, k=4)
    users = {x.userId for x in analytics.user_genre_profile(r, lines).select("userId").distinct().collect()}
    rows = out.collect()
    assert {x.userId for x in rows} == users and all(0 <= x.cluster < 4 for x in rows)


def test_components_of_a_long_chain(spark):
    from reelmart.operators.graph import bipartite_components
    # Invented chain m000 - m001 - ... - m063 linked by one tag per neighbour pair.
    n = 64
    pairs = [(f"t{i}", f"m{i:03d}") for i in range(n - 1)] + [(f"t{i}", f"m{i + 1:03d}") for i in range(n - 1)]
    df = spark.createDataFrame(pairs, "tag string, movie_id string")
    labels = {r.movie_id: r.label for r in bipartite_components(df, "movie_id", "tag").collect()}
    assert labels == {f"m{i:03d}": "m000" for i in range(n)}
