"""Exact search for the best matches between two tables of vectors.

A match scores the dot product of two vectors, so a candidate can score no more
than both lengths multiplied. Candidates are sorted by length and cut into
bands. Every query first meets the band of the longest ones; its worst match
there tells which further bands can still hold a better one, and only those
are joined. Inside a band, the first few principal axes of the candidates and
the length of what remains give a closer limit, and only pairs whose limit
reaches the query's worst match are scored. No pair is left out that could
win, and no side has to fit into one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import global_row_number

#: Candidates that a task holds, and queries that meet a band in one task.
BAND_ROWS = 16_384
TASK_QUERIES = 100_000
#: Axes that count exactly in the first estimate of a score.
AXES = 3
_PIECE = 256
#: Room for rounding when a limit is compared with a score.
_SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Directions in which the vectors are longest, as columns; only sums of products are gathered."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = _matrix(batch.column(0))
            total = total + rows.T @ rows if len(rows) else total
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("features").mapInArrow(products, "place bigint, total double")
    found = sorted(sums.groupBy("place").agg(F.sum("total")).collect())
    size = int(len(found) ** 0.5)
    return np.linalg.eigh(np.array([total for _, total in found]).reshape(size, size))[1][:, ::-1]


class Band:
    """Some candidates with their ids, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        self.ids, self.vectors, self.axes = ids, vectors, axes
        self.outline = self._outlined(vectors)
        self.scored = 0

    def _outlined(self, vectors: np.ndarray) -> np.ndarray:
        """Places on the first axes, then the length of the rest: products of outlines are limits of scores."""
        turned = vectors @ self.axes
        return np.column_stack([turned[:, :AXES], np.linalg.norm(turned[:, AXES:], axis=1)])

    def best(self, queries: np.ndarray, n: int, worst: np.ndarray) -> Iterator[list[tuple[float, int]]]:
        """For each query, up to ``n`` candidates that score ``worst`` or more, best first."""
        n = min(n, len(self.ids))
        tried = min(5 * n, len(self.ids))
        for at in range(0, len(queries), _PIECE):
            some = queries[at : at + _PIECE]
            limit = self._outlined(some) @ self.outline.T
            limit += _SLACK * (1 + np.abs(limit))
            first = np.argpartition(-limit, tried - 1, axis=1)[:, :tried]
            scores = np.einsum("qd,qnd->qn", some, self.vectors[first])
            floor = np.maximum(np.partition(scores, tried - n, axis=1)[:, tried - n], worst[at : at + _PIECE])
            floor -= _SLACK * np.abs(floor)
            row, column = np.nonzero(limit >= floor[:, None])
            self.scored += first.size + len(row)
            score = np.einsum("pd,pd->p", some[row], self.vectors[column])
            order = np.lexsort((self.ids[column], -score, row))
            cuts = np.searchsorted(row[order], np.arange(len(some) + 1))
            for low, high in zip(cuts, cuts[1:], strict=False):
                own = order[low:high][:n]
                yield [(s, i) for s, i in zip(score[own].tolist(), self.ids[column[own]].tolist(), strict=True)]


_FOUND = pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())]))


def _found(matches: list[list[tuple[float, int]]]) -> pa.Array:
    return pa.array([[{"score": s, "id": i} for s, i in own] for own in matches], _FOUND)


def best_matches(queries: DataFrame, candidates: DataFrame, n: int = 10, band_rows: int = BAND_ROWS) -> DataFrame:
    """``id``, ``rank`` (from 1), ``match`` and ``score`` of the ``n`` best candidates of every query.

    Both tables have a whole number ``id`` and an array ``features`` of one
    length. Equal scores go to the smaller id. There are fewer ranks only if
    there are fewer candidates.
    """
    schema = "id bigint, rank int, match bigint, score float"
    if candidates.isEmpty() or queries.isEmpty():
        return queries.sparkSession.createDataFrame([], schema)
    context = queries.sparkSession.sparkContext
    axes = _principal_axes(candidates)
    squares = F.transform("features", lambda x: x.cast("double") * x)
    length = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    placed = global_row_number(candidates.select("id", "features", (-length).alias("short")), ["short", "id"], "place")
    bands = placed.select("id", "features", "short", F.floor((F.col("place") - 1) / band_rows).cast("int").alias("band"))
    longest = np.array([-r.short for r in bands.groupBy("band").agg(F.min("short").alias("short")).orderBy("band").collect()])
    head = bands.where("band = 0").select("id", "features").toArrow()
    shared = context.broadcast((head.column(0).to_numpy(), _matrix(head.column(1))))

    def meet_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = Band(*shared.value, axes)
        for batch in batches:
            vectors = _matrix(batch.column(1))
            found = list(band.best(vectors, n, np.full(len(vectors), -np.inf)))
            worst = np.array([own[-1][0] if len(own) == n else -np.inf for own in found])
            reach = np.linalg.norm(vectors, axis=1)[:, None] * longest * (1 + _SLACK) >= worst[:, None]
            last = reach.sum(axis=1) - 1  # the bands get shorter
            yield pa.record_batch(
                [*batch.columns, _found(found), pa.array(worst), pa.array(last.astype(np.int32))],
                ["id", "features", "found", "worst", "last"],
            )

    found_type = "array<struct<score:double,id:bigint>>"
    vectors = queries.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<double>").alias("features"))
    met = vectors.mapInArrow(meet_first, f"id bigint, features array<double>, found {found_type}, worst double, last int")
    found = met.select("id", "found")
    if len(longest) > 1:
        further = met.where("last > 0").select("id", "features", "worst", F.explode(F.sequence(F.lit(1), "last")).alias("band"))
        parts = further.groupBy("band").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("parts"))

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            band = Band(right.column("id").to_numpy(), _matrix(right.column("features")), axes)
            matches = list(band.best(_matrix(left.column("features")), n, left.column("worst").to_numpy()))
            return pa.table([left.column("id"), _found(matches)], ["id", "found"])

        part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
        left = further.join(parts, "band").select("band", part, "id", "features", "worst")
        right = bands.join(parts, "band").select(
            "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("id").cast("long").alias("id"), "features"
        )
        pairs = left.groupBy("band", "part").cogroup(right.groupBy("band", "part"))
        found = found.union(pairs.applyInArrow(meet, f"id bigint, found {found_type}"))
    ranked = F.expr("slice(array_sort(flatten(collect_list(found)), (a, b) -> CASE "
                    f"WHEN a.score > b.score OR (a.score = b.score AND a.id < b.id) THEN -1 ELSE 1 END), 1, {n})")
    return found.groupBy("id").agg(ranked.alias("found")).select("id", F.posexplode("found").alias("place", "m")).select(
        "id", (F.col("place") + 1).cast("int").alias("rank"), F.col("m.id").alias("match"), F.col("m.score").cast("float").alias("score")
    )
