"""Quality rules learned from labels: boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.boosted_trees import FlatTrees, fit_boosted_trees
from strata.llm.statistics import COUNTS, FEATURES, feature_matrix, text_counts
from strata.session import cut_lineage, read_table

#: Labelled documents that the trees are fitted on, at most (about).
TRAINING_ROWS = 20_000
#: Noise can only lower the score, whatever a sample may suggest.
FALLING = ("symbol_share", "repeat_share", "dup_line_share", "echo_share")
MIN_SCORE = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def document_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the counts of :mod:`strata.llm.statistics` for every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(1))
            yield pa.RecordBatch.from_pydict({"key": batch.column(0)} | {k: pa.array(v) for k, v in counts.items()})

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)).withColumnRenamed(
        "key", key
    )


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``key``; all rows if there are fewer."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(1e6 * size / total))


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> FlatTrees:
    """Trees that predict ``label`` = 1 from the statistics of labelled documents.

    At most about ``training_rows`` labelled documents reach the driver. Rows
    with a null label are left out; without labels the score is constant.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    chosen = bounded_sample(known, key, training_rows)
    sample = statistics.join(chosen, key).select("_label", *COUNTS).toPandas()
    counts = {name: sample[name].to_numpy() for name in COUNTS}
    constraints = [-1 if name in FALLING else 0 for name in FEATURES]
    return fit_boosted_trees(feature_matrix(counts), sample["_label"].to_numpy() == 1, constraints)


def apply_quality_rules(
    statistics: DataFrame, trees: FlatTrees, key: str = "doc_id", min_score: float = MIN_SCORE
) -> DataFrame:
    """``statistics`` with ``base_failed``, ``score`` and ``kept``.

    The base rule fails texts under 50 words and texts of which over half the
    words stand in repeated windows. Others are kept from ``min_score`` on.
    """
    shared = statistics.sparkSession.sparkContext.broadcast(trees)
    kind = statistics.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {name: batch.column(name).to_numpy() for name in COUNTS}
            score = shared.value.probability(feature_matrix(counts))
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
            )
            verdict = {"base_failed": failed, "score": score, "kept": ~failed & (score >= min_score)}
            columns = {name: batch.column(name) for name in (key, *COUNTS)}
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array(np.asarray(v)) for k, v in verdict.items()})

    schema = f"`{key}` {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return statistics.select(key, *COUNTS).mapInArrow(judge, schema + ", base_failed boolean, score double, kept boolean")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics, base rule and learned verdict for every document."""
    statistics = cut_lineage(document_statistics(read_table(spark, tables_dir, "documents")))
    trees = fit_quality_rules(statistics, read_table(spark, tables_dir, "labels"))
    judged = apply_quality_rules(statistics, trees)
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select(*first, "score", *[c for c in COUNTS if c not in first])
