"""Estimated tag overlap against the exact one of all pairs."""

import os
from collections import defaultdict

import pytest

from reelmart.plans.similar_movies import similar_movies_by_tags_minhash


def exact(tags):
    sets = defaultdict(set)
    for r in tags.where("tag is not null").select("movieId", "tag").distinct().collect():
        sets[r.movieId].add(r.tag)
    return sets


@pytest.mark.parametrize("source", ["sf_dir", "odd_dir", "one common tag"])
def test_errors_stay_within_bounds(spark, request, source):
    if source == "one common tag":
        # Made-up tags: all movies share one, a third have no other, the rest come in series of three.
        rows = [(m, "common") for m in range(900)] + [(m, f"s{m // 3}-{k}") for m in range(300, 900) for k in range(m // 3 % 7 + 3)]
        tags = spark.createDataFrame(rows, "movieId long, tag string")
    else:
        tags = spark.read.parquet(os.path.join(request.getfixturevalue(source), "user_tags.parquet"))
    sets, found = exact(tags), defaultdict(dict)
    for r in similar_movies_by_tags_minhash(tags).collect():
        found[r.movieId][r.pos] = (r.other_id, r.est_jaccard)

    def overlap(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    errors = []
    for movie, rows in found.items():
        assert sorted(rows) == list(range(1, len(rows) + 1)) and len(rows) <= 5
        others = [rows[k] for k in sorted(rows)]
        assert len({o for o, _ in others}) == len(others) and movie not in dict(others)
        assert [e for _, e in others] == sorted((e for _, e in others), reverse=True)
        assert all(sets[movie] & sets[o] for o, _ in others)
        errors += [abs(e - overlap(movie, o)) for o, e in others]
    assert sum(e <= 0.15 for e in errors) >= 0.95 * len(errors)
    wanted = hit = 0
    for movie in sets:
        best = sorted((overlap(movie, o) for o in sets if o != movie), reverse=True)[:5]
        for k, b in enumerate(best, 1):
            if b >= 0.7:
                wanted += 1
                hit += k in found[movie] and overlap(movie, found[movie][k][0]) >= b - 0.15
    assert wanted and hit >= 0.95 * wanted, (hit, wanted)
