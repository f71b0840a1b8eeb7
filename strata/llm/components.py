"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Join the neighbours of each node ``a`` to the smallest node among them and ``a``."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = edges.join(lowest, "a")
    if only_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = lowest.select("a", F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type. Large-star and small-star
    steps alternate until every node points to the smallest one of its
    component; the number of steps grows with the logarithm of the longest path.
    Each step aggregates before it joins, so a node with very many edges is no
    hot spot, and is cut off at a reliable checkpoint.
    """
    stars = edges.toDF("a", "b").where("a != b")
    stars = cut_lineage(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, only_larger=True).where("a != b").distinct()
        stars = cut_lineage(_to_smallest(large, only_larger=False).where("a != b").distinct())
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
