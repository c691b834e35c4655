"""Training rows and fair scores against direct statements of both."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.plans import rating_models
from reelmart.plans.ratings import latest_ratings
from tests.conftest import as_multiset, duck_for

SCHEMA = "userId int, movieId int, rating double, timestamp long"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_training_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = rating_models.rating_training_features_job(spark, path)
    want = duck_for(path).sql(rating_models.RATING_TRAINING_FEATURES_SQL)
    assert found.columns == want.columns
    assert as_multiset(found.collect()) == as_multiset(want.fetchall())


def test_training_rows_of_keys_with_very_many_ratings(spark, sf_dir, monkeypatch):
    """Stretches of time that are summed up apart change nothing."""
    want = duck_for(sf_dir).sql(rating_models.RATING_TRAINING_FEATURES_SQL)
    monkeypatch.setattr(rating_models, "STRETCH_ROWS", 15)
    found = rating_models.rating_training_features_job(spark, sf_dir)
    assert as_multiset(found.collect()) == as_multiset(want.fetchall())


def shuffled_rows(spark, df):
    """Rows that the shuffles of a query's final plan wrote."""
    rows = df.collect()
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        elif name != "ReusedExchange":
            if name == "Exchange":
                total += plan.metrics().apply("shuffleRecordsWritten").value()
            plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return total, len(rows)


def test_training_rows_move_once_for_users_and_once_for_movies(spark):
    # Invented ratings, each in a second of its own.
    ratings = spark.range(4_000).selectExpr("int(id % 97) userId", "int(id % 89) movieId", "double(id % 5) rating", "id * 7000 timestamp")
    moved, n = shuffled_rows(spark, rating_models.rating_training_features(ratings))
    assert n == 4_000 and moved < 3 * n


def test_current_ratings_move_once(spark):
    ratings = spark.range(4_000).selectExpr("int(id % 97) userId", "int(id % 89) movieId", "double(id % 5) rating", "id * 7000 timestamp")
    moved, n = shuffled_rows(spark, latest_ratings(ratings))
    assert n == 4_000 and moved == n


def test_later_rows_change_no_earlier_ones(spark, odd_dir):
    ratings = spark.read.parquet(os.path.join(odd_dir, "user_ratings.parquet"))
    middle = ratings.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    every = rating_models.rating_training_features(ratings).where(F.col("timestamp") < middle).collect()
    early = rating_models.rating_training_features(ratings.where(F.col("timestamp") < middle)).collect()
    assert early and as_multiset(every) == as_multiset(early)


def exact_scores(pairs):
    """The offsets that minimise the squared errors, from all equations at once."""
    users, u = np.unique([p.userId for p in pairs], return_inverse=True)
    movies, m = np.unique([p.movieId for p in pairs], return_inverse=True)
    rating = np.array([p.rating for p in pairs])
    design = np.zeros((len(pairs), len(users) + len(movies)))
    design[np.arange(len(pairs)), u] = design[np.arange(len(pairs)), len(users) + m] = 1
    mean = rating.mean()
    offsets = np.linalg.solve(design.T @ design + 10 * np.eye(design.shape[1]), design.T @ (rating - mean))
    return {int(i): (int((m == k).sum()), rating[m == k].mean(), mean + offsets[len(users) + k]) for k, i in enumerate(movies)}


def test_scores_are_those_of_the_exact_solution(spark, odd_dir):
    # Invented ratings: 40 users of different strictness, one movie that all of them rate.
    draw = np.random.default_rng(5)
    rows = [(u, m, float(np.clip(round(2 * (3 + u % 5 / 2 - 1 + draw.normal())) / 2, 0.5, 5)), 100 + m)
            for u in range(40) for m in range(60) if m == 0 or draw.random() < 0.2]
    rows += [rows[0], (1, 1, float("nan"), 900), (2, 99, None, 5), (3, 98, 4.0, None)]
    for ratings in (spark.createDataFrame(rows, SCHEMA), spark.read.parquet(os.path.join(odd_dir, "user_ratings.parquet"))):
        pairs = [p for p in latest_ratings(ratings).collect() if np.isfinite(p.rating)]
        want = exact_scores(pairs)
        found = {r.movieId: (r.n_ratings, r.mean_rating, r.score) for r in rating_models.fair_movie_scores(ratings).collect()}
        assert found.keys() == want.keys()
        for movie, values in want.items():
            assert found[movie] == pytest.approx(values, rel=1e-4)


def test_no_ratings_no_scores(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not rating_models.fair_movie_scores(empty).collect() and not rating_models.rating_training_features(empty).collect()


def test_scores_read_the_ratings_of_a_user_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rating_models, "new_folder", lambda spark, purpose: str(tmp_path / purpose))
    ratings = spark.range(0, 3_000, 1, 6).selectExpr("int(id % 97) userId", "int(id % 89) movieId", "double(id % 5) rating", "id timestamp")
    assert rating_models.fair_movie_scores(ratings).count() == 89
    stored = spark.read.parquet(str(tmp_path / "current-ratings")).withColumn("file", F.input_file_name())
    assert stored.count() == 3_000 and stored.select("userId", "file").distinct().count() == 97
