"""Explicit-feedback matrix factorization (ALS) and its reports.

Ratings are ``user_id int, movie_id int, rating float``.  ALS alternates
distributed least-squares solves over blocked factor tables; its lineage is
cut at the session's reliable checkpoint folder every few iterations.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.matches import best_matches
from strata.session import checkpoint_root

DEFAULT_RANK = 10
DEFAULT_ITERATIONS = 5
DEFAULT_REGULARIZATION = 0.01


def fit_als(
    ratings: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_ITERATIONS,
    reg: float = DEFAULT_REGULARIZATION,
    seed: int = 11,
    nonnegative: bool = False,
) -> ALSModel:
    """Fit user and movie factors; unseen users or movies predict nothing."""
    checkpoint_root(ratings.sparkSession)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, nonnegative=nonnegative,
        userCol="user_id", itemCol="movie_id", ratingCol="rating",
        coldStartStrategy="drop", checkpointInterval=5,
    )
    return als.fit(ratings)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``; pairs with an unseen user or movie drop out."""
    return model.transform(pairs)


def prediction_errors(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """One row: predicted pairs, RMSE, and the RMSE of predicting the mean
    training rating on the same pairs (the mean is one scalar action)."""
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = F.lit(mean if mean is not None else 0.0)
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(baseline - F.col("rating"), 2))).alias("mean_rmse"),
    )


def recommend_movies(model: ALSModel, n: int = 10) -> DataFrame:
    """Top ``n`` movies for every user: ``user_id, rank, movie_id, score``."""
    found = best_matches(model.userFactors, model.itemFactors, n)
    return found.select(F.col("id").cast("int").alias("user_id"), "rank", F.col("match").cast("int").alias("movie_id"), "score")


def recommend_users(model: ALSModel, n: int = 10) -> DataFrame:
    """Top ``n`` users for every movie: ``movie_id, rank, user_id, score``."""
    found = best_matches(model.itemFactors, model.userFactors, n)
    return found.select(F.col("id").cast("int").alias("movie_id"), "rank", F.col("match").cast("int").alias("user_id"), "score")


def factor_tables(model: ALSModel) -> DataFrame:
    """Both factor tables stacked: ``side`` ('user' or 'movie'), ``id``, ``features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), "id", "features")
    return users.unionByName(movies)
