"""Bloom filter laws: sizing, no false negatives, bounded false positives, merging."""

from __future__ import annotations

import math

import pytest
from oracle import duck

from strata.operators import bloom
from strata.plans import bloom as jobs
from strata.plans import corpus


def test_sizing():
    m, k = bloom.optimal_size(1000, 0.01)
    assert m == math.ceil(-1000 * math.log(0.01) / math.log(2) ** 2) and k == 7
    with pytest.raises(ValueError):
        bloom.optimal_size(10, 0.0)


def test_build_fill_and_size(spark, sf001):
    row = jobs.bloom_filter_build(spark, sf001).first()
    vocab = duck(sf001).execute(corpus.CORPUS_VOCABULARY_SQL).fetchall()
    assert row["n"] == len(vocab)
    expected = 1 - math.exp(-row["k"] * row["n"] / row["m"])
    assert abs(row["fill"] - expected) <= 0.02


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_probe_has_no_false_negatives(spark, request, folder):
    tables = request.getfixturevalue(folder)
    report = jobs.bloom_error_report(spark, tables).first()
    assert report["false_negatives"] == 0
    assert report["probes"] > 0
    if report["absent"] >= 1000:
        assert report["false_positives"] <= 0.02 * report["absent"]


def test_in_corpus_is_exact(spark, sf001):
    flags = {r["word"]: r["in_corpus"] for r in jobs.bloom_probe_words(spark, sf001).collect()}
    vocab = {w for (w, _n) in duck(sf001).execute(corpus.CORPUS_VOCABULARY_SQL).fetchall()}
    assert all(flag == (w in vocab) for w, flag in flags.items())


def test_merge_equals_single_filter(spark, sf001):
    docs = corpus.corpus(spark, sf001)
    flt, vocab, n = jobs.corpus_filter(spark, docs)
    merged = {r["word"]: r["might_contain"] for r in jobs.bloom_merge(spark, sf001).collect()}
    single = {r["word"]: r["might_contain"] for r in jobs.bloom_probe_words(spark, sf001).collect()}
    assert merged == single
    with_empty = bloom.merge(flt, bloom.empty(spark, flt.m, flt.k))
    assert with_empty.bits.exceptAll(flt.bits).count() == 0
    assert flt.bits.exceptAll(with_empty.bits).count() == 0
    with pytest.raises(ValueError):
        bloom.merge(flt, bloom.empty(spark, flt.m + 1, flt.k))


def test_membership_job(spark, odd_dir):
    rows = {r["word"]: r for r in jobs.bloom_membership_job(spark, odd_dir).collect()}
    assert len(rows) == 8
    assert all(r["might_contain"] for r in rows.values() if r["in_corpus"])


def test_stream_words_not_in_corpus(spark, sf001):
    from pyspark.sql import functions as F

    from strata.functions.text import nonempty_whitespace_tokens
    from strata.streaming.new_words import stream_words_not_in_corpus

    got = stream_words_not_in_corpus(spark, sf001)
    vocab = {w for (w, _n) in duck(sf001).execute(corpus.CORPUS_VOCABULARY_SQL).fetchall()}
    rows = got.collect()
    assert all(r["word"] not in vocab for r in rows)
    lines = spark.read.parquet(f"{sf001}/stream_lines.parquet")
    truth = (
        lines.select(F.window("received_at", "3 seconds").start.alias("batch_start"),
                     F.explode(nonempty_whitespace_tokens(F.col("value"))).alias("word"))
        .groupBy("batch_start", "word").count()
    )
    absent = [r for r in truth.collect() if r["word"] not in vocab]
    listed = {(r["batch_start"], r["word"]): r["count"] for r in rows}
    missing = [r for r in absent if (r["batch_start"], r["word"]) not in listed]
    assert all(listed[(r["batch_start"], r["word"])] == r["count"] for r in absent
               if (r["batch_start"], r["word"]) in listed)
    assert len(missing) <= 0.02 * max(len(absent), 1) + 1


def test_empty_corpus_filter(spark):
    docs = spark.createDataFrame([], "path string, text string")
    flt, vocab, n = jobs.corpus_filter(spark, docs)
    assert n == 0 and (flt.m, flt.k) == (64, 1)
    probes = spark.createDataFrame([("a",), ("b",)], "word string")
    answers = {r["word"]: r["might_contain"] for r in jobs.flag_probes(flt, vocab, probes).collect()}
    assert answers == {"a": False, "b": False}
    assert bloom.fill(flt).first()["fill"] == 0.0
