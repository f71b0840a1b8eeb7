"""Word vectors factorized from weighted neighbour counts, and the words most alike by them.

Every frequent word has a row that tells how much more often than by chance each
context stands next to it (positive pointwise mutual information). A context is
a frequent token together with its side, before or after the word. Frequent
neighbours such as articles weigh little, since they stand next to every word.

Contexts share a fixed number of columns, added with random signs, so that the
products of rows stay about the same however many contexts there are. Tasks add
up the products of columns, and the eigenvectors of that table turn every row
into a short vector along the main directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.annotate import LETTERS_ONLY, VECTOR_SIZE
from strata.operators.matches import best_matches
from strata.operators.ranking import global_row_number
from strata.session import cut_lineage

MIN_COUNT = 10
#: Columns that the contexts share.
COLUMNS = 1_024
#: Below 1, contexts that are rare weigh less.
SMOOTHING = 0.75
_PIECE = 1_024


def neighbour_weights(tokens: DataFrame, min_count: int = MIN_COUNT, columns: int = COLUMNS) -> DataFrame:
    """``word`` and its ``weights``, an array of ``(place, weight)`` with a place for each context.

    ``tokens`` has ``path, sentence, token, result``. Words are lower-cased, of
    letters only and occur ``min_count`` times or more, contexts as often. A word
    that never stands next to a context has no weights.
    """
    lower = tokens.select("path", "sentence", "token", F.lower("result").alias("word"))
    counts = lower.groupBy("word").agg(F.count("*").alias("n"))
    frequent = cut_lineage(counts.where(F.col("n") >= min_count).select("word"))
    words = frequent.where(F.col("word").rlike(LETTERS_ONLY))
    sentence = Window.partitionBy("path", "sentence").orderBy("token")
    near = F.array(*[
        F.struct(word.over(sentence).alias("near"), F.lit(after).alias("after"))
        for word, after in ((F.lag("word"), False), (F.lead("word"), True))
    ])
    met = lower.select("word", near.alias("c")).select("word", F.inline("c")).where("near IS NOT NULL")
    pairs = met.groupBy("word", "near", "after").agg(F.count("*").alias("n"))
    known = pairs.join(words, "word", "left_semi").join(frequent.toDF("near"), "near", "left_semi")
    cells = cut_lineage(known)
    of_context = cells.groupBy("near", "after").agg(F.pow(F.sum("n"), F.lit(SMOOTHING)).alias("of_context"))
    total = of_context.agg(F.sum("of_context")).first()[0] or 1.0
    of_word = cells.groupBy("word").agg(F.sum("n").alias("of_word"))
    weight = F.log(F.col("n") * total / (F.col("of_word") * F.col("of_context")))
    weighted = cells.join(of_context, ["near", "after"]).join(of_word, "word").withColumn("weight", weight)
    drawn = F.xxhash64("near", "after")
    place = F.pmod(drawn, F.lit(columns)).cast("int").alias("place")
    sign = F.when(F.shiftright(drawn, 40).bitwiseAND(1) == 1, 1.0).otherwise(-1.0)
    cell = F.struct(place, (sign * F.col("weight")).alias("weight"))
    rows = weighted.where("weight > 0").groupBy("word").agg(F.collect_list(cell).alias("weights"))
    return words.join(rows, "word", "left").select(
        "word", F.coalesce("weights", F.array().cast(rows.schema["weights"].dataType)).alias("weights")
    )


def _pieces(column: pa.ListArray, columns: int) -> Iterator[np.ndarray]:
    for at in range(0, len(column), _PIECE):
        piece = column.slice(at, _PIECE)
        cells = piece.flatten()
        matrix = np.zeros((len(piece), columns))
        row = np.repeat(np.arange(len(piece)), piece.value_lengths().to_numpy())
        np.add.at(matrix, (row, cells.field("place").to_numpy()), cells.field("weight").to_numpy())
        yield matrix


def factorized_vectors(weights: DataFrame, size: int = VECTOR_SIZE, columns: int = COLUMNS) -> DataFrame:
    """``word`` and its ``vector`` of ``size`` numbers and length 1 (all 0 for a word without weights)."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, columns))
        for batch in batches:
            for rows in _pieces(batch.column(0), columns):
                total += rows.T @ rows
        place = np.flatnonzero(np.triu(total))
        yield pa.record_batch([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    cells = weights.select("weights").mapInArrow(products, "place bigint, total double")
    # No more than columns * columns / 2 numbers, whatever the size of the corpus.
    found = cells.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros(columns * columns)
    gram[found.column("place").to_numpy()] = found.column("total").to_numpy()
    values, axes = np.linalg.eigh(gram.reshape(columns, columns), UPLO="U")
    # The square root of the singular values keeps the first directions from deciding alone.
    strength = np.maximum(values[::-1][:size], 1e-9) ** -0.25
    turn = np.zeros((columns, size))
    turn[:, : len(strength)] = axes[:, ::-1][:, :size] * strength

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows in _pieces(batch.column(1), columns):
                vectors = rows @ turn
                length = np.linalg.norm(vectors, axis=1, keepdims=True)
                vectors = np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 1e-9)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * size
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.ravel()))
                yield pa.record_batch([batch.column(0).slice(done, len(rows)), lists], ["word", "vector"])
                done += len(rows)

    return weights.select("word", "weights").mapInArrow(project, "word string, vector array<double>")


def similar_words(vectors: DataFrame, n: int = 10) -> DataFrame:
    """``word, rank, similar, similarity``: for every word the ``n`` others with the highest cosine."""
    numbered = cut_lineage(global_row_number(vectors, ["word"], "id"))
    named = numbered.select("id", "word")
    rows = numbered.select("id", F.col("vector").alias("features"))
    # One more, since a word is its own best match.
    found = best_matches(rows, rows, n + 1).where("id != match")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("rank"))
    others = found.withColumn("rank", rank).where(F.col("rank") <= n)
    similar = named.select(F.col("id").alias("match"), F.col("word").alias("similar"))
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("score").cast("double")))
    return others.join(named, "id").join(similar, "match").select("word", "rank", "similar", cosine.alias("similarity"))
