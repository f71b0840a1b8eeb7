"""Bloom filter jobs over the corpus vocabulary.

The corpus vocabulary (distinct whitespace tokens of whole documents) sizes
the filter and is the exact answer the filter is checked against.  It is
materialised once in the checkpoint folder, because the word count, the
filter build and the exact membership all read it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import nonempty_whitespace_tokens, whitespace_tokens
from strata.operators import bloom, words
from strata.plans.corpus import PROBE_WORDS, corpus
from strata.session import cut_lineage, read_table
from strata.sources import formats

FPP = 0.01


def corpus_filter(spark: SparkSession, docs: DataFrame, fpp: float = FPP):
    """``(filter, vocabulary, n)`` for a document table ``(path, text)``."""
    vocab = cut_lineage(words.vocabulary(docs).select("word"))
    n = vocab.count()
    m, k = bloom.optimal_size(n, fpp)
    return bloom.build(vocab, m, k), vocab, n


def stream_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty whitespace tokens of the stream lines."""
    lines = read_table(spark, tables_dir, "stream_lines")
    return lines.select(F.explode(nonempty_whitespace_tokens(F.col("value"))).alias("word")).distinct()


def flag_probes(bloom_filter, vocab: DataFrame, probes: DataFrame) -> DataFrame:
    """``(word, in_corpus, might_contain)`` for every distinct probe."""
    exact = words.exact_membership(probes, vocab, "in_corpus")
    answers = bloom.probe(bloom_filter, probes)
    return exact.join(answers, "word", "left").select(
        "word", "in_corpus", F.coalesce("might_contain", F.lit(False)).alias("might_contain")
    )


def bloom_filter_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and fill of the 1% filter over the corpus words."""
    flt, _vocab, n = corpus_filter(spark, corpus(spark, tables_dir))
    return bloom.fill(flt).select(
        F.lit(n).cast("long").alias("n"), F.lit(flt.m).cast("long").alias("m"),
        F.lit(flt.k).cast("int").alias("k"), "fill",
    )


def bloom_probe_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream token probed against the corpus filter, with exact membership."""
    flt, vocab, _n = corpus_filter(spark, corpus(spark, tables_dir))
    return flag_probes(flt, vocab, stream_probes(spark, tables_dir))


def bloom_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False positives, false negatives and error rate on the stream tokens."""
    return bloom.error_report(bloom_probe_words(spark, tables_dir))


def bloom_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file filters merged by OR, probed with the stream tokens."""
    docs = corpus(spark, tables_dir)
    vocab = cut_lineage(words.vocabulary(docs).select("word"))
    m, k = bloom.optimal_size(vocab.count(), FPP)
    per_file = docs.select("path", F.explode(whitespace_tokens(F.col("text"))).alias("word"))
    merged = bloom.merge_groups(bloom.build_per_group(per_file.distinct(), "path", m, k), m, k)
    return flag_probes(merged, vocab, stream_probes(spark, tables_dir))


def bloom_membership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight probe words: exact membership and the filter's answer."""
    flt, vocab, _n = corpus_filter(spark, corpus(spark, tables_dir))
    return flag_probes(flt, vocab, words.probe_table(spark, PROBE_WORDS))


def run_membership(spark: SparkSession, folder: str, probe_words: list[str], fpp: float = FPP):
    """The Bloom job over a folder of text files read whole.

    Returns the per-probe answers and their error report.
    """
    flt, vocab, _n = corpus_filter(spark, formats.read_documents(spark, folder), fpp)
    flags = flag_probes(flt, vocab, words.probe_table(spark, probe_words))
    return flags, bloom.error_report(flags)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Bloom filter membership over a corpus folder")
    parser.add_argument("folder")
    parser.add_argument("probes", nargs="+")
    parser.add_argument("--fpp", type=float, default=FPP)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("bloom-membership").getOrCreate()
    flags, report = run_membership(spark, args.folder, args.probes, args.fpp)
    flags.show(truncate=False)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
