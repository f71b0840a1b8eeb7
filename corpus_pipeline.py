"""From raw documents to packed training sequences, one written stage at a time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.cotraining import fit_quality_model, keep_good_documents
from strata.llm.decontaminate import remove_passages
from strata.llm.line_dedup import drop_boilerplate_lines
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.packing import pack_sequences
from strata.session import read_table, work_path


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the text, in the given columns."""
    counted = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return counted.select(*[F.col(f"`{c}`") for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifier accepts; the others go."""
    return keep_good_documents(docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that most pages of their source share."""
    return _recounted(drop_boilerplate_lines(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of the benchmark items."""
    return _recounted(remove_passages(docs, read_table(spark, sf_dir, "benchmark")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: a row for each piece of each document and its place.

    The tokenizer file lies in the folder named by TOKENIZER_DIR.
    """
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_site_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``.

    Each stage is written to the shared work folder and read again, so a lost
    executor repeats no earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
