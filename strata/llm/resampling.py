"""Draw the documents that look most like a target collection.

The words of a text (or runs of words) are hashed into buckets. A bucket gains
by how much more often it occurs in the target than in the corpus, a document
weighs as much as its features gain on average, and documents are drawn
without replacement in proportion to the exponential of their weight: each
gets its weight plus random noise from a Gumbel distribution, and the highest
sums win. The noise comes from a hash of the document's key, so a repeated
run draws the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.span_crc import span_crcs
from strata.llm.words import ASCII_PUNCTUATION, blocks, string_bytes
from strata.operators.ranking import global_row_number
from strata.session import cut_lineage, read_table

RUN_WORDS = 1
BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024

_SPACE = 0x20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(ASCII_PUNCTUATION)] = False


def text_features(texts: pa.Array, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, ...]]:
    """Number of words, number of features and all feature buckets of consecutive texts.

    Words are runs of ASCII letters, digits and other characters beyond ASCII, with
    A-Z as a-z. Features are all runs of 1 to ``run_words`` words, joined by one
    space. The buckets come text by text for each length of a run, with the
    text that each belongs to.
    """
    for _, block in blocks(texts):
        data, offsets = string_bytes(block)
        # A space before every text keeps the words of neighbours apart.
        padded = np.insert(_LOWER[data], offsets[:-1], _SPACE)
        padded = np.append(padded, np.uint8(_SPACE))
        text_starts = offsets + np.arange(len(offsets))
        inside = _IS_WORD[padded]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        first = np.searchsorted(starts, text_starts)
        # Keep one separator after each word and make it a space.
        kept = inside | np.append(False, inside[:-1])
        joined = np.where(inside, padded, np.uint8(_SPACE))[kept]
        stops = np.flatnonzero(joined == _SPACE)
        begins = np.append(0, stops[:-1] + 1) if len(stops) else stops
        n_words = np.diff(first)
        owner = np.repeat(np.arange(len(block)), n_words)
        left = np.repeat(first[1:], n_words) - np.arange(len(owner))
        n_features = np.zeros(len(block), np.int64)
        found, owners = [], []
        for size in range(1, run_words + 1):
            at = np.flatnonzero(left >= size)
            found.append(span_crcs(joined, begins[at], stops[at + size - 1]) % buckets)
            owners.append(owner[at])
            n_features += np.maximum(n_words - size + 1, 0)
        yield n_words, n_features, np.concatenate(found).astype(np.int64), np.concatenate(owners)


def bucket_counts(table: DataFrame, text: str = "text", run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found, _ in text_features(batch.column(0), run_words, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = table.select(table[text]).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in rows.collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down.

    Every bucket counts as seen once more than it was, in both.
    """
    n, corpus_size, target_size = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log(float((t + 1) * (corpus_size + n)) / float((s + 1) * (target_size + n))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number made from the key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_ranks(
    documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = PERCENT, min_words: int = MIN_WORDS, run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words or more, ``percent`` percent are
    drawn (rounded down) and ranked from 1 by falling score, equal scores by
    rising key; ``rank`` is null for all others. A null or empty text has no
    features and weight 0. Rows that repeat a key have the same noise and are
    drawn one by one. A row without a key has no score and is never drawn.
    An empty target draws by how rare a document's words are in the corpus.
    """
    gains = bucket_gains(
        bucket_counts(documents, text, run_words, buckets), bucket_counts(target, target_text, run_words, buckets)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n_words, n_features, found, owners in text_features(batch.column(1), run_words, buckets):
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, owners, gains[found])
                weight = total // np.maximum(n_features, 1)
                columns = [pa.array(c) for c in (n_words, n_features, weight)]
                yield pa.record_batch([batch.column(0).slice(at, len(n_words)), *columns], ["key", "words", "n_features", "weight"])
                at += len(n_words)

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"key {kind}, words bigint, n_features bigint, weight bigint")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("key"), seed))
    can_win = (F.col("words") >= min_words) & F.col("score").isNotNull()
    scored = cut_lineage(scored.withColumn("place", F.when(can_win, -F.col("score"))))
    drawn = scored.agg(F.count("place")).first()[0] * percent // 100
    ranked = global_row_number(scored, ["place", "key"], "rank")
    return ranked.select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def draw_like_target(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``documents`` whose key is drawn; the options are those of :func:`importance_ranks`."""
    drawn = importance_ranks(documents, target, key, **options).where("rank is not null")
    return documents.join(drawn.select(F.col(key).alias("_drawn")).distinct(), documents[key] == F.col("_drawn"), "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the tenth that is drawn."""
    return importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
