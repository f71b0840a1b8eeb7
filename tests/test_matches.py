"""Best matches between vectors against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators import recommend
from strata.operators.matches import Band, best_matches
from strata.session import read_table
from strata.sources.records import valid_ratings


@pytest.mark.parametrize("band_rows", [7, 100, 1000])
def test_equals_all_pairs(spark, band_rows):
    draw = np.random.default_rng(3)
    candidates = np.round(draw.normal(size=(300, 6)) * draw.gamma(1, size=(300, 1)), 1)
    candidates[50:60] = candidates[0]  # equal scores
    queries = np.round(np.vstack([draw.normal(size=(80, 6)), np.zeros((1, 6))]), 1)
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<double>") for x in (queries, candidates)]
    got = {(r.id, r["rank"]): (r.match, r.score) for r in best_matches(*tables, n=5, band_rows=band_rows).collect()}
    assert len(got) == 81 * 5
    scores = queries @ candidates.T
    for i, own in enumerate(scores):
        best = sorted(range(300), key=lambda j: (-round(own[j], 9), j))[:5]
        assert [round(got[i, r][1], 4) for r in range(1, 6)] == pytest.approx([own[j] for j in best], abs=1e-3)
        assert len({got[i, r][0] for r in range(1, 6)}) == 5
        assert all(own[got[i, r][0]] == pytest.approx(got[i, r][1], abs=1e-5) for r in range(1, 6))


def test_few_candidates_and_empty_tables(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<float>")
    assert [tuple(r) for r in best_matches(one, one).collect()] == [(1, 1, 1, 5.0)]
    assert best_matches(one, one.limit(0)).count() == best_matches(one.limit(0), one).count() == 0


def test_recommendations_stay_the_same_with_few_scored_pairs(spark, sf01):
    model = recommend.fit_als(valid_ratings(read_table(spark, sf01, "rating_lines")), 10, 10, 0.1)
    for got, want, key, other in [
        (recommend.recommend_movies(model), model.recommendForAllUsers(10), "user_id", "movie_id"),
        (recommend.recommend_users(model), model.recommendForAllItems(10), "movie_id", "user_id"),
    ]:
        found: dict[int, dict[int, float]] = {}
        for r in got.collect():
            found.setdefault(r[key], {})[r[other]] = r.score
        known = {r[key]: {m[other]: m.rating for m in r.recommendations} for r in want.collect()}
        assert found.keys() == known.keys()
        for i, own in found.items():
            assert sorted(own.values()) == pytest.approx(sorted(known[i].values()), abs=1e-4)
    users, movies = (np.array([r.features for r in f.collect()]) for f in (model.userFactors, model.itemFactors))
    for queries, candidates in ((users, movies), (movies, users)):
        band = Band(np.arange(len(candidates)), candidates, np.linalg.eigh(candidates.T @ candidates)[1][:, ::-1])
        assert len(list(band.best(queries, 10, np.full(len(queries), -np.inf)))) == len(queries)
        assert band.scored < 0.5 * len(users) * len(movies)
