"""Rating parsing, splits and the factorization's quality bars."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same, duck
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from strata.operators import recommend, splits
from strata.plans import ratings
from strata.sources import records

CASES = [
    (ratings.parse_rating_lines, ratings.PARSE_RATING_LINES_SQL),
    (ratings.ratings_contiguous_folds, ratings.RATINGS_CONTIGUOUS_FOLDS_SQL),
    (ratings.ratings_holdout_split, ratings.RATINGS_HOLDOUT_SPLIT_SQL),
    (ratings.ratings_holdout_capped, ratings.RATINGS_HOLDOUT_CAPPED_SQL),
    (ratings.rating_split_files, ratings.RATING_SPLIT_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_malformed_line_fails_by_default(spark):
    lines = spark.createDataFrame([("1::2::3::4",), ("1::2::3",)], "value string")
    with pytest.raises(Exception, match="malformed rating line"):
        records.parse_ratings(lines).collect()
    kept = records.parse_ratings(lines, on_error=records.KEEP).collect()
    assert [r["valid"] for r in kept] == [True, False]


def test_fold_sizes(spark):
    df = spark.range(13).selectExpr("CAST(id AS INT) AS k")
    sizes = sorted((r["fold"], r["count"]) for r in
                   splits.contiguous_folds(df, ["k"], 5).groupBy("fold").count().collect())
    assert sizes == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 5)]
    tiny = splits.contiguous_folds(df.limit(3), ["k"], 5)
    assert {r["fold"] for r in tiny.collect()} == {5}


def test_holdout_cap_is_global(spark):
    rows = [(1, m, 3.0, 0) for m in range(3)] + [(2, m, 3.0, 0) for m in range(3)]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts long")
    out = splits.holdout_per_key(df, "user_id", ["movie_id", "ts", "rating"], {"c": (1, 2)}, max_test=3)
    tests = sorted((r["user_id"], r["movie_id"]) for r in out.filter("role = 'test'").collect())
    assert tests == [(1, 0), (1, 1), (2, 0)]
    assert out.count() == 6


def test_holdout_keeps_repeated_rows(spark):
    rows = [(1, 5, 4.0, 9)] * 3 + [(1, 6, 2.0, 9)]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts long")
    out = splits.holdout_per_key(df, "user_id", ["movie_id", "ts", "rating"], {"a": (1, 2), "b": (3, 4)})
    got = sorted((r["set"], r["movie_id"], r["role"]) for r in out.collect())
    assert got == sorted([("a", 5, "test"), ("a", 5, "test"), ("a", 5, "train"), ("a", 6, "train"),
                          ("b", 5, "train"), ("b", 5, "train"), ("b", 5, "test"), ("b", 6, "test")])


def test_split_files_from_the_command(spark, sf0001):
    base = tempfile.mkdtemp(prefix="strata-splits-")
    spark.read.parquet(f"{sf0001}/rating_lines.parquet").write.text(f"{base}/lines")
    ratings.main([f"{base}/lines", f"{base}/out", "--splits", "--keep-malformed"])

    def held(name):
        return records.parse_ratings(spark.read.text(f"{base}/out/file={name}")).select(*ratings.RATING_COLUMNS)

    valid = ratings.ratings(spark, sf0001).count()
    for split in ("r5", "ra", "rb"):
        assert held(f"{split}.train").count() + held(f"{split}.test").count() == valid
    fold = ratings.with_folds(spark, sf0001).filter("fold = 2").select(*ratings.RATING_COLUMNS)
    assert held("r2.test").exceptAll(fold).count() == 0 and fold.exceptAll(held("r2.test")).count() == 0


def test_split_files_without_ratings(spark):
    lines = spark.createDataFrame([("not a rating",)], "value string")
    out = os.path.join(tempfile.mkdtemp(prefix="strata-splits-"), "out")
    report = ratings.write_split_files(lines, out, records.KEEP).collect()
    assert len(report) == 14 and all((r["lines"], r.users, r.movies) == (0, 0, 0) for r in report)


def test_best_model_is_saved(spark):
    # Made-up ratings with a plain structure: even users like even movies.
    rows = [(u, m, 5.0 if (u + m) % 2 == 0 else 1.0, 0) for u in range(30) for m in range(30)]
    table = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts long")
    folder = os.path.join(tempfile.mkdtemp(prefix="strata-model-"), "best")
    found = ratings.select_model(table, folder).collect()
    assert len(found) == 4 and len({(r.predicted, r.mean_rmse) for r in found}) == 1
    (best,) = [r for r in found if r.chosen]
    assert best.rmse == min(r.rmse for r in found) < 0.9 * best.mean_rmse
    assert ALSModel.load(folder).rank == 10
    none = ratings.select_model(table.limit(0), f"{folder}-none").collect()
    assert [(r.predicted, r.rmse, r.chosen) for r in none] == [(0, None, False)] * 4


def test_own_rating_lines(spark):
    # Made-up ratings of a new user.
    lines = spark.createDataFrame([("0::7::4::9::A::B",), ("0::8::?::9::Unseen",)], "value string")
    assert [tuple(r) for r in ratings.parse_own_ratings(lines).collect()] == [(0, 7, 4.0, 9)]


def test_held_out_predictions_beat_the_mean(spark):
    # At sf0.01 a movie has about three ratings, too few for a rank-10 model to
    # beat the mean; the planted structure shows from sf0.1 on.
    from conftest import data_root

    tables = os.path.join(data_root(), "sf0.1")
    pred = ratings.predict_held_out_ratings(spark, tables)
    folded = ratings.with_folds(spark, tables)
    mean = folded.filter("fold < 5").agg(F.avg("rating")).first()[0]
    row = pred.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["n"] > 0 and row["rmse"] <= 0.9 * row["base"]


def test_fold_evaluation(spark, sf0001):
    rows = ratings.als_fold_evaluation(spark, sf0001).orderBy("fold").collect()
    assert [r["fold"] for r in rows] == [1, 2, 3, 4, 5]
    total = ratings.ratings(spark, sf0001).count()
    assert all(r["train_rows"] + r["test_rows"] == total for r in rows)


def test_recommendations(spark, sf0001):
    recs = ratings.recommend_movies_per_user(spark, sf0001)
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("movie_id").alias("d"))
    movies = ratings.ratings(spark, sf0001).select("movie_id").distinct().count()
    assert all(r["n"] == r["d"] == min(10, movies) for r in per_user.collect())
    users = ratings.recommend_users_per_movie(spark, sf0001)
    assert users.select("movie_id").distinct().count() == movies


def test_job_reports_error(spark, sf0001):
    row = ratings.movie_recommendation_job(spark, sf0001).first()
    assert row["test_rows"] > 0 and row["rmse"] >= 0 and row["mean_rmse"] > 0
    factors = ratings.rating_factor_model(spark, sf0001)
    assert {r["side"] for r in factors.select("side").distinct().collect()} == {"user", "movie"}
    assert recommend.DEFAULT_RANK == len(factors.first()["features"])


def _sf01():
    from conftest import data_root

    return os.path.join(data_root(), "sf0.1")


def test_recommendation_quality(spark):
    tables = _sf01()
    rated = ratings.ratings(spark, tables)
    overall = rated.agg(F.avg("rating")).first()[0]
    movies = ratings.recommend_movies_per_user(spark, tables)
    hits = movies.join(rated, ["user_id", "movie_id"])
    per_user = hits.groupBy("user_id").agg(F.avg("rating").alias("r"))
    assert per_user.agg(F.avg("r")).first()[0] >= overall
    ordered = movies.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("s")
    ).collect()
    assert all(all(a["score"] >= b["score"] for a, b in zip(r["s"], r["s"][1:])) for r in ordered)
    users = ratings.recommend_users_per_movie(spark, tables)
    assert users.join(rated, ["user_id", "movie_id"]).agg(F.avg("rating")).first()[0] >= overall
    assert users.select("movie_id").distinct().count() == rated.select("movie_id").distinct().count()


def test_fold_errors_beat_the_mean_when_enough_pairs(spark):
    tables = _sf01()
    folded = ratings.with_folds(spark, tables)
    report = {r["fold"]: r for r in ratings.als_fold_evaluation(spark, tables).collect()}
    for fold, row in report.items():
        if row["predicted"] < 100:
            continue
        mean = folded.filter(F.col("fold") != fold).agg(F.avg("rating")).first()[0]
        model = ratings._fit(folded.filter(F.col("fold") != fold))
        pred = recommend.predict(model, folded.filter(F.col("fold") == fold))
        base = pred.agg(F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2)))).first()[0]
        assert row["rmse"] <= base


def test_only_written_numbers_are_ratings(spark):
    good = ["1::2::4::5", "1::2::4.5::5", "1::2::.5::5", "1::2::4e0::5"]
    bad = ["1::2::4f::5", "1::2::4d::5", "1::2::NaN::5", "1::2::Infinity::5", "1::2::::5"]
    lines = spark.createDataFrame([(v,) for v in good + bad], "value string")
    got = {r.value: r.valid for r in records.parse_ratings(lines, on_error="keep").collect()}
    assert got == {v: v in good for v in good + bad}
