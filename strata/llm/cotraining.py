"""Classify document quality from two views that teach each other.

One classifier sees only the text, the other only the page's metadata. Both
start from the same labelled documents. In each round, either of them labels
the unlabelled documents it is sure about for the other. The scores of both
views are then calibrated on labelled documents kept apart, and combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.quality_rules import bounded_sample
from strata.llm.statistics import FEATURES, feature_matrix, text_counts
from strata.llm.words import ASCII_PUNCTUATION, blocks, mix, words_of
from strata.session import read_table

#: Labelled and unlabelled documents that the classifiers are fitted on, at most (about).
LABELLED_ROWS = 12_000
UNLABELLED_ROWS = 4_000
ROUNDS = 3
#: A view must be this sure to label a document for the other view.
CONFIDENT = 0.97
MIN_SCORE = 0.5
METADATA = ("source", "lang", "n_chars")

_FEATURE_BITS = 18
_SELECTED = 1024
#: Edges of the value ranges into which each text statistic falls.
_RANGES = np.array([1e-4, 3e-3, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 1.5, 3, 4, 5, 6, 7, 8, 10, 20, 50])

Sparse = tuple[np.ndarray, np.ndarray]  # feature numbers of all rows, and the edges of the rows


def _number(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def text_features(texts: pa.Array, used: np.ndarray | None = None) -> Sparse:
    """Distinct words without punctuation, and the range of each text statistic.

    With ``used``, words whose number has no weight there are left out.
    """
    numbers, rows = [], []
    for at, block in blocks(texts):
        words = words_of(block, ASCII_PUNCTUATION, fold_case=True)
        pairs = words.rows() << _FEATURE_BITS | _number(words.hashes)
        if used is not None:
            pairs = pairs[used[pairs & (1 << _FEATURE_BITS) - 1] != 0]
        pairs = np.unique(pairs)
        values = np.digitize(feature_matrix(text_counts(block)), _RANGES) + 100 * np.arange(1, len(FEATURES) + 1)
        numbers += [pairs & (1 << _FEATURE_BITS) - 1, _number(values.ravel().astype(np.uint64))]
        rows += [(pairs >> _FEATURE_BITS) + at, np.repeat(np.arange(len(block)), len(FEATURES)) + at]
    if not rows:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return np.concatenate(numbers)[order].astype(np.int32), np.searchsorted(row[order], np.arange(len(texts) + 1))


def metadata_features(columns: Sequence[pa.Array]) -> Sparse:
    """The value of each metadata column; numbers fall into ranges that double."""
    rows = len(columns[0])
    found = np.zeros((rows, len(columns)), np.int32)
    for i, column in enumerate(columns):
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            values = np.nan_to_num(np.array(column.cast(pa.float64()).fill_null(-1), float), nan=-1)
            hashes = np.where(values < 0, 0, np.log2(np.maximum(values, 0) + 1).astype(int) + 1).astype(np.uint64)
        else:
            hashes = words_of(column.cast(pa.string()).fill_null("?"), b"").hashes
            empty = np.array([not v for v in column.fill_null("?").to_pylist()])
            filled = np.zeros(rows, np.uint64)
            filled[~empty] = hashes
            hashes = filled
        found[:, i] = _number(hashes + np.uint64(1000 * (i + 1)))
    return found.ravel(), np.arange(rows + 1) * len(columns)


@dataclass
class LinearView:
    """A logistic classifier over sparse features, calibrated by slope and shift."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, rows: Sparse) -> np.ndarray:
        numbers, edges = rows
        total = np.append(0.0, np.cumsum(self.weights[numbers], dtype=np.float64))
        return self.slope * (total[edges[1:]] - total[edges[:-1]] + self.bias) + self.shift


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float, steps: int = 100) -> np.ndarray:
    """Weights and intercept (last) of ridge logistic regression, by accelerated descent."""
    x = x.astype(np.float32, copy=False)
    penalty = np.full(x.shape[1] + 1, ridge, np.float32)
    penalty[-1] = 0

    def margin(w: np.ndarray) -> np.ndarray:
        return x @ w[:-1] + w[-1]

    def spread(error: np.ndarray) -> np.ndarray:
        return np.append(error @ x, error.sum()) / len(x)

    v = np.ones(x.shape[1] + 1, np.float32)
    for _ in range(8):
        v = spread(margin(v / np.linalg.norm(v)))
    rate = 1 / (0.3 * np.linalg.norm(v) + ridge)
    good = good.astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(margin(ahead), -30, 30))) - good
        new = (ahead - rate * (spread(error) + penalty * ahead)).astype(np.float32)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


def fit_view(rows: Sparse, chosen: np.ndarray, good: np.ndarray, ridge: float = 1e-4) -> LinearView:
    """Fit a view on the rows ``chosen``, with the features that tell the classes apart most."""
    numbers, edges = rows
    own = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    place = np.full(len(edges) - 1, -1)
    place[chosen] = np.arange(len(chosen))
    inside = place[own] >= 0
    numbers, own = numbers[inside], place[own[inside]]
    size, share = 1 << _FEATURE_BITS, good.mean()
    seen, hits = np.bincount(numbers, minlength=size), np.bincount(numbers, good[own], minlength=size)
    distance = np.abs(hits - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    best = np.argsort(-distance, kind="stable")[:_SELECTED]
    best = best[distance[best] > 1]
    column = np.full(size, -1)
    column[best] = np.arange(len(best))
    used = column[numbers] >= 0
    x = np.zeros((len(chosen), len(best)), np.float32)
    x[own[used], column[numbers[used]]] = 1
    fitted = fit_logistic(x, good, ridge)
    weights = np.zeros(size, np.float32)
    weights[best] = fitted[:-1]
    return LinearView(weights, float(fitted[-1]))


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class QualityModel:
    """Two calibrated views and how much each of them counts."""

    views: tuple[LinearView, LinearView] | None
    mixture: np.ndarray
    constant: float = 1.0

    def scores(self, text: Sparse, metadata: Sparse) -> np.ndarray:
        """Columns: combined score, text score, metadata score (0 to 1)."""
        if self.views is None:
            return np.full((len(text[1]) - 1, 3), self.constant)
        margins = np.stack([v.margin(r) for v, r in zip(self.views, (text, metadata), strict=True)], 1)
        return _chance(np.column_stack([margins @ self.mixture[:-1] + self.mixture[-1], margins]))


def co_train(text: Sparse, metadata: Sparse, label: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views; ``label`` is 1, 0 or, for unlabelled rows, -1.

    A fifth of the labelled rows is kept for calibration. With one class only,
    the score is constant.
    """
    known = np.flatnonzero(label >= 0)
    if len(known) < 10 or label[known].min() == label[known].max():
        return QualityModel(None, np.zeros(3), float(label[known].mean() >= 0.5) if len(known) else 1.0)
    order = known[np.argsort(mix(known.astype(np.uint64)))]
    apart, start = order[: len(order) // 5], order[len(order) // 5 :]
    views, free = [text, metadata], np.flatnonzero(label < 0)
    lessons = [(start, label[start].astype(float))] * 2
    for turn in range(rounds + 1):
        fitted = [fit_view(rows, *lesson) for rows, lesson in zip(views, lessons, strict=True)]
        for view, rows in zip(fitted, views, strict=True):
            line = fit_logistic(view.margin(rows)[apart, None] / 10, label[apart].astype(float), 1e-4)
            view.slope, view.shift = max(float(line[0]) / 10, 1e-3), float(line[1])
        if turn == rounds or not len(free):
            break
        for teacher, learner in ((0, 1), (1, 0)):
            chance = _chance(fitted[teacher].margin(views[teacher])[free])
            sure = (chance >= CONFIDENT) | (chance <= 1 - CONFIDENT)
            lessons[learner] = (
                np.concatenate([start, free[sure]]),
                np.concatenate([label[start], chance[sure] > 0.5]).astype(float),
            )
    margins = np.stack([v.margin(r)[apart] for v, r in zip(fitted, views, strict=True)], 1)
    mixture = fit_logistic(margins / 10, label[apart].astype(float), 1e-4)
    return QualityModel((fitted[0], fitted[1]), np.append(mixture[:-1] / 10, mixture[-1]))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    metadata: Sequence[str] = METADATA, labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS,
) -> QualityModel:
    """Co-train on a bounded sample of labelled and unlabelled documents.

    A document is good if its ``quality`` is 1 and it is not ``toxic``. Rows
    with neither a known fault nor a known quality count as unlabelled.
    """
    fault = (F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    good = F.when(fault, 0).when(F.col("quality") == 1, 1)
    known = labels.select(F.col(key), good.alias("good")).dropna().groupBy(key).agg(F.min("good").alias("good"))
    columns = [F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(metadata)]
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), *columns)
    chosen = bounded_sample(known, key, labelled_rows).withColumnRenamed(key, "key")
    others = bounded_sample(
        documents.select(F.col(key).alias("key")).join(known.select(F.col(key).alias("key")), "key", "left_anti"),
        "key", unlabelled_rows,
    )
    sample = chosen.unionByName(others.distinct().withColumn("good", F.lit(-1)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (numbers, edges), (own, _) = text_features(batch.column("text")), metadata_features(_metadata(batch))
            own = own.reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_pydict({
                "good": batch.column("good"), "text": [numbers[a:b].tobytes() for a, b in zip(edges, edges[1:])],
                "metadata": [row.tobytes() for row in own],
            })

    found = rows.join(sample, "key").drop("key").mapInArrow(measure, "good int, text binary, metadata binary").toPandas()

    def joined(column: str) -> Sparse:
        sizes = np.array([len(v) // 4 for v in found[column]], np.int64)
        return np.frombuffer(b"".join(found[column]), np.int32), np.append(0, np.cumsum(sizes))

    return co_train(joined("text"), joined("metadata"), found["good"].to_numpy(np.int64))


def _metadata(batch: pa.RecordBatch) -> list[pa.Array]:
    return [batch.column(i) for i, name in enumerate(batch.schema.names) if name.startswith("m")]


def score_quality(
    documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text",
    metadata: Sequence[str] = METADATA, min_score: float = MIN_SCORE,
) -> DataFrame:
    """``key``, ``score``, ``text_score``, ``metadata_score`` and ``kept`` for every row.

    Null and empty texts are scored by their metadata and empty statistics.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(metadata)]
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), *columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                used = shared.value.views and shared.value.views[0].weights
                text_rows = text_features(part.column("text"), used)
                found = shared.value.scores(text_rows, metadata_features(_metadata(part)))
                columns = [pa.array(np.ascontiguousarray(c)) for c in found.T]
                yield pa.record_batch([part.column("key"), *columns, pa.array(found[:, 0] >= min_score)], ["key", "a", "b", "c", "kept"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"key {kind}, a double, b double, c double, kept boolean")
    return scored.toDF(key, "score", "text_score", "metadata_score", "kept")


def keep_good_documents(
    documents: DataFrame, model: QualityModel, text: str = "text",
    metadata: Sequence[str] = METADATA, min_score: float = MIN_SCORE,
) -> DataFrame:
    """The rows of ``documents`` that score at least ``min_score``, all columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = documents.columns
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                fields = part.column(0).flatten()
                used = shared.value.views and shared.value.views[0].weights
                found = shared.value.scores(
                    text_features(fields[names.index(text)], used),
                    metadata_features([fields[names.index(c)] for c in metadata]),
                )
                yield part.filter(pa.array(found[:, 0] >= min_score))

    return rows.mapInArrow(choose, rows.schema).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of both views, their combination and the verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    return score_quality(documents, fit_quality_model(documents, read_table(spark, tables_dir, "labels")))
