"""Items that the same people rated alike.

Two items are as similar as the cosine between their ratings over all users. The
ratings of many users meet in one matrix product for each pair of item blocks,
so a task sends on one sum for two items, not one for every user who rated
both, and a user who rated everything costs no more than the items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import global_row_number

#: Items in one block, and users whose ratings are multiplied at once.
BLOCK_ITEMS = 512
PIECE_USERS = 1_024

_SUMS = "a int, b int, length_a double, length_b double, product double, users bigint"


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One ``rating`` for each user and movie: the latest, and the highest of those."""
    latest = F.max(F.struct("ts", "rating")).getField("rating").cast("double")
    return ratings.groupBy("user_id", "movie_id").agg(latest.alias("rating"))


def _dense(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, users: int) -> np.ndarray:
    matrix = np.zeros((users, BLOCK_ITEMS))
    matrix[rows, columns] = values
    return matrix


def _block_sums(users: np.ndarray, places: np.ndarray, items: pa.StructArray) -> Iterator[pa.RecordBatch]:
    """Products and common users of all items that one piece of users rated; ``users`` count from 0."""
    ids, ratings, lengths = (items.field(f).to_numpy(zero_copy_only=False) for f in ("movie_id", "rating", "length"))
    order = np.argsort(places, kind="stable")
    users, places, ids, ratings, lengths = (v[order] for v in (users, places, ids, ratings, lengths))
    blocks, starts = np.unique(places // BLOCK_ITEMS, return_index=True)
    cuts = [*zip(starts, [*starts[1:], len(places)], strict=True)]
    count = int(users.max()) + 1

    def block(number: int):
        low, high = cuts[number]
        column = places[low:high] % BLOCK_ITEMS
        facts = np.zeros((2, BLOCK_ITEMS))
        facts[:, column] = ids[low:high], lengths[low:high]
        return facts, *(_dense(users[low:high], column, v, count) for v in (ratings[low:high], 1.0))

    for first in range(len(blocks)):
        facts_a, rated_a, seen_a = block(first)
        for second in range(first, len(blocks)):
            facts_b, rated_b, seen_b = block(second) if second > first else (facts_a, rated_a, seen_a)
            common = seen_a.T @ seen_b
            if second == first:
                common = np.triu(common, 1)
            a, b = np.nonzero(common)
            products = (rated_a.T @ rated_b)[a, b]
            yield pa.record_batch(
                [
                    pa.array(facts_a[0, a].astype(np.int32)), pa.array(facts_b[0, b].astype(np.int32)),
                    pa.array(facts_a[1, a]), pa.array(facts_b[1, b]),
                    pa.array(products), pa.array(common[a, b].astype(np.int64)),
                ],
                ["a", "b", "length_a", "length_b", "product", "users"],
            )


def _common_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), PIECE_USERS):
            rated = batch.column(0).slice(at, PIECE_USERS)
            items = rated.flatten()
            users = np.repeat(np.arange(len(rated)), rated.value_lengths().to_numpy())
            yield from _block_sums(users, items.field("place").to_numpy(), items)


def similar_items(ratings: DataFrame, n: int = 10) -> DataFrame:
    """``movie_id, rank, similar_id, similarity, common_users``: the ``n`` movies most like each one.

    ``ratings`` has one ``rating`` for each ``user_id`` and ``movie_id``. The
    similarity is rounded to six decimals; ties go to the smaller id, and only
    similarities above 0 count.
    """
    length = F.sqrt(F.sum(F.col("rating") * F.col("rating")))
    movies = ratings.groupBy("movie_id").agg(length.alias("length"), (-F.count("*")).alias("few"))
    # Movies with many ratings share blocks, so most pairs of the other blocks have no users in common.
    placed = global_row_number(movies, ["few", "movie_id"], "place")
    placed = placed.select("movie_id", "length", (F.col("place") - 1).cast("int").alias("place"))
    rated = F.collect_list(F.struct("place", "movie_id", "rating", "length")).alias("rated")
    users = ratings.join(placed, "movie_id").groupBy("user_id").agg(rated).select("rated")
    sums = users.mapInArrow(_common_ratings, _SUMS).groupBy("a", "b", "length_a", "length_b")
    total = sums.agg(F.sum("product").alias("product"), F.sum("users").alias("common_users"))
    similarity = F.round(F.try_divide(F.try_divide("product", "length_a"), "length_b"), 6)
    pairs = total.withColumn("similarity", similarity).where("similarity > 0")
    both = F.explode(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")),
        F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id")),
    ))
    directed = pairs.select(both.alias("p"), "similarity", "common_users").select("p.*", "similarity", "common_users")
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_id")
    ranked = directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("movie_id", "rank", "similar_id", "similarity", "common_users")
