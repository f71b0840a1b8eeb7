"""Cluster vectors around centroids, with exact integer arithmetic.

Every vector is moved to its nearest centroid by an Orchard search: each
centroid keeps the others sorted by their distance to it. A search walks the
list of the nearest centroid so far, jumps to another list as soon as it finds
a closer one, skips what it has visited, and stops where the list is more than
twice as far away as the vector is: by the triangle inequality nothing beyond
can be nearer. Sums per cluster are added up by Spark, so only as many numbers
as the centroids have components reach the driver in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3

#: Scaled components below this keep every squared distance of 64 components within 64 bits.
_LARGEST = 1 << 27
_PIECE = 4096


def usable_vectors(column: pa.Array, dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a vector of ``dimensions`` finite numbers, and ``floor(scale * x)`` of their components.

    Vectors with a scaled component of 2**27 or more are left out as well: their
    distances do not fit a 64-bit integer.
    """
    offsets = np.asarray(column.offsets)
    sizes = np.diff(offsets)
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0]).cast(pa.float64()).fill_null(np.nan)
    rows = np.flatnonzero((sizes == dimensions) & column.is_valid().to_numpy(zero_copy_only=False))
    at = (offsets[rows] - offsets[0])[:, None] + np.arange(dimensions)
    scaled = np.floor(values.to_numpy(zero_copy_only=False)[at] * scale)
    fits = (np.abs(scaled) < _LARGEST).all(axis=1)  # false for NaN and infinity too
    return rows[fits], scaled[fits].astype(np.int64)


class OrchardSearch:
    """Nearest of some integer centroids; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        apart = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids]).reshape(n, n)
        others = np.array([[j for j in np.argsort(row, kind="stable") if j != i] for i, row in enumerate(apart)], np.int64)
        self.neighbours = others.reshape(n, max(n - 1, 0))
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the squared distance to it, for each vector."""
        found = [self._search(vectors[at : at + _PIECE]) for at in range(0, len(vectors), _PIECE)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All vectors walk at once; each has its own list and place in it."""
        n = len(self.centroids)
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(vectors), n), bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        walking = np.arange(len(vectors))
        while len(walking):
            walking = walking[place[walking] < n - 1]
            # Distances are squared, so twice as far is four times as much.
            near = self.apart[best[walking], place[walking]]
            walking = walking[near // 4 + (near % 4 > 0) <= distance[walking]]
            other = self.neighbours[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, other]
            rows, other = walking[new], other[new]
            visited[rows, other] = True
            measured = ((vectors[rows] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (measured < distance[rows]) | ((measured == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], measured[closer], 0
        return best, distance


def _first_centroids(vectors: DataFrame, key: str, vector: str, clusters: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The usable vectors with the smallest hashes of their keys."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, scaled = usable_vectors(batch.column(1), dimensions, scale)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(list(scaled), pa.list_(pa.int64()))], ["hash", "vector"])

    hashes = F.sha2(F.concat(F.lit(f"{seed}:"), vectors[key].cast("string")), 256)
    found = vectors.select(hashes.alias("hash"), vectors[vector].alias("vector")).mapInArrow(usable, "hash string, vector array<bigint>")
    first = found.orderBy(F.col("hash").asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row.vector for row in first], np.int64).reshape(len(first), dimensions)


def _cluster_sums(vectors: DataFrame, vector: str, search: OrchardSearch, dimensions: int, scale: int) -> tuple[list[int], list[list[int]], list[int]]:
    """Size, component sums and summed distance of every cluster."""
    clusters = len(search.centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, dimensions + 2), np.int64)
        for batch in batches:
            _, scaled = usable_vectors(batch.column(0), dimensions, scale)
            best, distance = search.nearest(scaled)
            for c in range(clusters):
                own = best == c
                total[c] += np.concatenate([[own.sum(), distance[own].sum()], scaled[own].sum(axis=0)])
        cluster, part = np.indices(total.shape)
        yield pa.record_batch([pa.array(x.ravel()) for x in (cluster, part, total)], ["cluster", "part", "total"])

    parts = vectors.select(vectors[vector]).mapInArrow(add, "cluster bigint, part bigint, total bigint")
    sums = [[0] * (dimensions + 2) for _ in range(clusters)]
    for row in parts.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        sums[row.cluster][row.part] = row.total
    return [s[0] for s in sums], [s[2:] for s in sums], [s[1] for s in sums]


def fit_centroids(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
    rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> np.ndarray:
    """Integer centroids after ``rounds`` rounds, one per row.

    They start as the vectors whose keys have the smallest hashes. In each round
    every centroid becomes the mean of its vectors, each component rounded down;
    one without vectors stays as it is. Repeated rows count each time. With
    fewer usable vectors than ``clusters`` there are fewer centroids.
    """
    centroids = _first_centroids(vectors, key, vector, clusters, seed, dimensions, scale)
    for _ in range(rounds if len(centroids) else 0):
        counts, sums, _ = _cluster_sums(vectors, vector, OrchardSearch(centroids), dimensions, scale)
        moved = [[s // n for s in own] if n else list(old) for n, own, old in zip(counts, sums, centroids.tolist(), strict=True)]
        if (moved == centroids).all():  # nothing would change any more
            break
        centroids = np.array(moved, np.int64)
    return centroids


def assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, key: str = "vec_id", vector: str = "embedding",
    dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared) and the summed distances of the cluster and of all.

    ``centroid_sha256`` is a digest of the cluster's centroid. Vectors that are
    null, of another length, or hold a null or non-finite number have no row.
    """
    search = OrchardSearch(centroids)
    inertias = _cluster_sums(vectors, vector, search, dimensions, scale)[2] if len(centroids) else []
    per_cluster, everything = np.array(inertias, np.int64), sum(inertias)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, scaled = usable_vectors(batch.column(1), dimensions, scale)
            if len(rows):
                best, distance = search.nearest(scaled)
                columns = [best.astype(np.int32), distance, per_cluster[best], np.full(len(best), everything), digests[best]]
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], names)

    names = ["key", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].alias("vector"))
    kind = rows.schema["key"].dataType.simpleString()
    kinds = [kind, "int", "bigint", "bigint", "bigint", "string"]
    return rows.mapInArrow(assign, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))).withColumnRenamed("key", key)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return assign_clusters(vectors, fit_centroids(vectors))
