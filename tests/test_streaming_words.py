"""Streaming word counts: equal to the batch answer, and restartable."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.operators import words
from strata.streaming import io
from strata.streaming import words as sw

CASES = [
    (sw.running_word_count, sw.RUNNING_WORD_COUNT_SQL),
    (sw.per_batch_word_count, sw.PER_BATCH_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _write_batch(spark, folder, lines):
    df = spark.createDataFrame([(ln,) for ln in lines], "value string")
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def test_running_count_restarts_from_checkpoint(spark):
    base = tempfile.mkdtemp(prefix="strata-stream-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    schema = "value string"
    _write_batch(spark, f"{src}/a", ["a b a"])
    stream = spark.readStream.schema(schema).parquet(f"{src}/*")
    q = sw.start_running_word_count(stream, out, ckpt, {"availableNow": True})
    io.run_until_caught_up(q)
    first = {r["word"]: r["count"] for r in io.latest_snapshot(spark, out, sw.WORD_COUNT_SCHEMA).collect()}
    assert first == {"a": 2, "b": 1}
    _write_batch(spark, f"{src}/b", ["a c"])
    stream = spark.readStream.schema(schema).parquet(f"{src}/*")
    q = sw.start_running_word_count(stream, out, ckpt, {"availableNow": True})
    io.run_until_caught_up(q)
    final = {r["word"]: r["count"] for r in io.latest_snapshot(spark, out, sw.WORD_COUNT_SCHEMA).collect()}
    assert final == {"a": 3, "b": 1, "c": 1}


def test_interval_counts_restart_per_interval(spark):
    base = tempfile.mkdtemp(prefix="strata-stream-")
    rows = [("a b a", "2026-12-01 10:00:00.5"), ("a c", "2026-12-01 10:00:03.2"),
            ("", "2026-12-01 10:00:04.0")]
    lines = spark.createDataFrame(rows, "value string, t string").select(
        "value", F.to_timestamp("t").alias("received_at"))
    lines.write.parquet(f"{base}/src")
    stream = spark.readStream.schema(lines.schema).parquet(f"{base}/src")
    q = sw.start_interval_word_count(stream, f"{base}/out", f"{base}/ckpt", {"availableNow": True})
    io.run_until_caught_up(q)
    got = sorted((r["batch_start"].second, r["word"], r["count"])
                 for r in sw.final_interval_counts(spark, f"{base}/out").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (3, "", 1), (3, "a", 1), (3, "c", 1)]


def test_running_equals_batch_word_count(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "stream_lines.parquet"))
    batch = words.count_words(words.line_space_tokens(lines))
    stream = sw.running_word_count(spark, sf001)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_interval_counts_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="strata-stream-")
    schema = "value string, received_at timestamp"

    def arrive(name, rows):
        df = spark.createDataFrame(rows, "value string, t string").select(
            "value", F.to_timestamp("t").alias("received_at"))
        df.coalesce(1).write.parquet(f"{base}/src/{name}")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{base}/src/*")
        q = sw.start_interval_word_count(stream, f"{base}/out", f"{base}/ckpt", {"availableNow": True})
        io.run_until_caught_up(q)
        return sorted((r["batch_start"].second, r["word"], r["count"])
                      for r in sw.final_interval_counts(spark, f"{base}/out").collect())

    arrive("a", [("x y", "2026-12-01 10:00:00.1"), ("x", "2026-12-01 10:00:01.0")])
    assert run() == [(0, "x", 2), (0, "y", 1)]
    assert run() == [(0, "x", 2), (0, "y", 1)]
    # A late line for the first interval and a line for the next one.
    arrive("b", [("x", "2026-12-01 10:00:02.9"), ("z", "2026-12-01 10:00:03.5")])
    assert run() == [(0, "x", 3), (0, "y", 1), (3, "z", 1)]


def test_interval_counts_append_when_interval_closes(spark):
    base = tempfile.mkdtemp(prefix="strata-stream-")
    schema = "value string, received_at timestamp"
    for name, rows in [("a", [("x y", "2026-12-01 10:00:00.1")]),
                       ("b", [("z", "2026-12-01 10:00:09.0")]),
                       ("c", [("w", "2026-12-01 10:00:20.0")])]:
        df = spark.createDataFrame(rows, "value string, t string").select(
            "value", F.to_timestamp("t").alias("received_at"))
        df.coalesce(1).write.parquet(f"{base}/src/{name}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/src/*")
    q = sw.start_interval_word_count(stream, f"{base}/out", f"{base}/ckpt", {"availableNow": True},
                                     delay="1 second", mode="append")
    io.run_until_caught_up(q)
    got = sorted((r["batch_start"].second, r["word"], r["count"])
                 for r in sw.final_interval_counts(spark, f"{base}/out").collect())
    assert (0, "x", 1) in got and (0, "y", 1) in got
    assert all(second != 20 for second, _w, _c in got)
