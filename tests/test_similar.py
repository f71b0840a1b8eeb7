"""Movies and words most like each other, and the words of a day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.operators import similar_items
from strata.operators import similar_words as sw
from strata.plans import annotate, ratings, tweets


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_similar_movies_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(ratings.similar_movies(spark, tables), duck(tables), ratings.SIMILAR_MOVIES_SQL)


def test_similar_items_against_plain_sums(spark):
    rated = spark.range(4000).selectExpr(
        "CAST(id % 97 AS INT) AS user_id", "CAST(pmod(xxhash64(id), 90) AS INT) AS movie_id", "CAST(1 + id % 5 AS DOUBLE) AS rating"
    ).dropDuplicates(["user_id", "movie_id"]).cache()
    whole = sorted(similar_items.similar_items(rated).collect())
    by_user: dict[int, dict[int, float]] = {}
    for r in rated.collect():
        by_user.setdefault(r.movie_id, {})[r.user_id] = r.rating
    for movie, rank, other, similarity, users in whole:
        a, b = by_user[movie], by_user[other]
        common = a.keys() & b.keys()
        length = sum(v * v for v in a.values()) ** 0.5 * sum(v * v for v in b.values()) ** 0.5
        assert users == len(common) and 1 <= rank <= 10
        assert similarity == pytest.approx(sum(a[u] * b[u] for u in common) / length, abs=1e-6)
    assert len(whole) == 900


def test_common_ratings_do_not_depend_on_blocks_and_pieces(monkeypatch):
    draw = np.random.default_rng(5)
    users = [
        [{"place": int(p), "movie_id": int(p) + 100, "rating": float(draw.integers(0, 6)), "length": float(p + 1)} for p in draw.choice(30, n, False)]
        for n in draw.integers(1, 12, 40)
    ]
    want: dict[tuple, list] = {}
    for rated in users:
        own = sorted((r["movie_id"], r["rating"]) for r in rated)
        for at, (a, x) in enumerate(own):
            for b, y in own[at + 1 :]:
                total = want.setdefault((a, b), [0.0, 0])
                total[0] += x * y
                total[1] += 1
    batch = pa.record_batch([pa.array(users)], ["rated"])
    for items, piece in ((512, 1024), (7, 1024), (7, 3), (4, 1)):
        monkeypatch.setattr(similar_items, "BLOCK_ITEMS", items)
        monkeypatch.setattr(similar_items, "PIECE_USERS", piece)
        got: dict[tuple, list] = {}
        for part in similar_items._common_ratings(iter([batch.slice(0, 17), batch.slice(17), batch.slice(40)])):
            for r in part.to_pylist():
                assert (r["length_a"], r["length_b"]) == (r["a"] - 99, r["b"] - 99)
                total = got.setdefault((r["a"], r["b"]), [0.0, 0])
                total[0] += r["product"]
                total[1] += r["users"]
        assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_trending_words_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(tweets.trending_words(spark, tables), duck(tables), tweets.TRENDING_WORDS_SQL)


def test_words_with_the_same_neighbours_are_alike(spark):
    # Fruits are eaten and tools are used; what follows is the same for all of them.
    groups = {"eat": ["apple", "pear", "plum", "fig"], "use": ["saw", "drill", "file", "clamp"]}
    words = [(verb, noun, n) for verb, nouns in groups.items() for noun in nouns for n in range(15)]
    rows = [
        ("d", i, at, word)
        for i, (verb, noun, n) in enumerate(words)
        for at, word in enumerate(["We" if n % 2 else "They", verb, noun, "daily" if n % 3 else "often", "."])
    ]
    tokens = spark.createDataFrame(rows, "path string, sentence int, token int, result string")
    vectors = sw.factorized_vectors(sw.neighbour_weights(tokens))
    found = sw.similar_words(vectors).where("rank <= 3").groupBy("word").agg(F.collect_set("similar").alias("near")).collect()
    near = {r.word: set(r.near) for r in found}
    for nouns in groups.values():
        for noun in nouns:
            assert near[noun] == set(nouns) - {noun}


def test_similar_words_of_the_corpus(spark, sf01):
    rows = annotate.similar_words(spark, sf01).collect()
    pairs = {(r.word, r.similar): r.similarity for r in rows}
    assert len(pairs) == len(rows) and all(a != b and -1 <= s <= 1 for (a, b), s in pairs.items())
    assert all(pairs.get((b, a), s) == s for (a, b), s in pairs.items())
    by_word: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.word, r.rank)):
        by_word.setdefault(r.word, []).append(r)
    for own in by_word.values():
        assert [r.rank for r in own] == list(range(1, 11))
        assert [r.similarity for r in own] == sorted((r.similarity for r in own), reverse=True)
    people = annotate.names(spark, sf01).where("label = 'PER'").collect()
    first = {r.phrase.split()[0].lower() for r in people} & by_word.keys()
    hits = [r.similar in first for name in first for r in by_word[name][:5]]
    assert len(first) < 20 or sum(hits) >= 0.25 * len(hits)
