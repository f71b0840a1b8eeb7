"""Streams, splitting and numbering on inputs that are late, long, split up or repeated."""

from __future__ import annotations

import tempfile

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.functions.text import text_lines, whitespace_tokens
from strata.operators.ranking import global_row_number, repeat_rows
from strata.plans import annotate, housing, shop
from strata.sources.records import decode_tweets
from strata.streaming import io
from strata.streaming import tweets as st
from strata.streaming import words as sw


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="strata-test-")


def test_folder_and_file_tables_stream_alike_and_late_lines_count(spark, sf0001, base):
    lines = spark.read.parquet(f"{sf0001}/stream_lines.parquet")
    lines.orderBy(F.xxhash64("value", "received_at")).repartition(4).write.parquet(f"{base}/stream_lines.parquet")
    stream = io.table_stream(spark, base, "stream_lines", max_files=1)
    query = sw.start_interval_word_count(stream, f"{base}/out", f"{base}/ckpt", {"availableNow": True})
    io.run_until_caught_up(query)
    assert_same(sw.final_interval_counts(spark, f"{base}/out"), duck(sf0001), sw.PER_BATCH_WORD_COUNT_SQL)
    assert_same(sw.running_word_count(spark, base), duck(sf0001), sw.RUNNING_WORD_COUNT_SQL)


def test_second_checkpoint_adds_to_the_store(spark, sf0001, base):
    for n in (1, 2):
        messages = io.table_stream(spark, sf0001, "tweet_messages")
        io.run_until_caught_up(st.start_ingest(messages, f"{base}/store", f"{base}/ckpt{n}", {"availableNow": True}))
    one = spark.read.parquet(f"{sf0001}/tweet_messages.parquet").count()
    assert st.read_store(spark, f"{base}/store").count() == 2 * one


def test_split_keeps_last_empty_line_and_long_runs_are_fast(spark):
    rows = spark.createDataFrame([("a\n\n",), ("a\r\n",), ("a" + "\t " * 50_000 + "b" + " \t" * 50_000,)], "v string")
    got = rows.select(text_lines("v").alias("l"), whitespace_tokens("v").alias("w")).collect()
    assert [r.l for r in got[:2]] == [["a", ""], ["a"]]
    assert got[2].w == ["a", "b"]


def test_only_single_json_objects_decode(spark):
    # Made-up messages, some deliberately corrupted.
    good = '{"id": 1, "date": "x", "user": "u", "text": "{not json", "retweets": 2}'
    values = [good, good + " x", good + good, f"[{good}]", '{"id": 1, "user": {"a": 1}, "text": ["b"]}']
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    got = decode_tweets(rows.withColumn("value", F.col("value").cast("binary"))).orderBy("offset").collect()
    assert [(r.id, r.user, r.text) for r in got] == [(1, "u", "{not json"), *[(None, None, None)] * 3, (1, None, None)]


def test_numbering_is_gapless_with_columns_outside_the_order(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("k"), F.rand(1).alias("extra"))
    numbered = global_row_number(rows, ["k"], "r", partitions=16)
    got = numbered.groupBy("r").agg(F.max("extra")).agg(F.count("*"), F.min("r"), F.max("r")).first()
    assert tuple(got) == (n, 1, n)


def test_repeat_rows(spark):
    rows = spark.createDataFrame([("a", 1_000_000), ("b", 0), ("c", 1)], "v string, n long")
    assert dict(repeat_rows(rows, "n").groupBy("v").count().collect()) == {"a": 1_000_000, "c": 1}


def test_day_revenue_and_product_pairs(spark, sf001):
    assert_same(shop.revenue_per_day(spark, sf001), duck(sf001), shop.REVENUE_PER_DAY_SQL)
    assert_same(shop.products_bought_together(spark, sf001), duck(sf001), shop.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_residuals_are_centred(spark, sf001):
    rows = housing.linear_model_residuals(spark, sf001)
    got = rows.agg(F.avg("residual"), F.max(F.abs(F.col("medv") - F.col("prediction") - F.col("residual")))).first()
    assert abs(got[0]) < 1e-6 and got[1] < 1e-9


def test_mentions_add_up_to_the_spans(spark, sf0001):
    mentions = annotate.entity_mentions(spark, sf0001)
    assert mentions.agg(F.sum("mentions")).first()[0] == annotate.chunk_entities(spark, sf0001).count()
    assert mentions.where("documents < 1 or documents > mentions").count() == 0
