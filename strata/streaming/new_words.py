"""Stream tokens the corpus Bloom filter has never seen, per arrival interval.

The filter is built (or loaded) once before the stream starts and stored as a
Parquet bit table, so every micro-batch probes the stored table instead of
rebuilding it.  Each micro-batch counts its own tokens per interval, probes
them and writes the rejected ones to its own folder, so a replayed micro-batch
overwrites itself.  The final view adds the counts up, however late a line came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import nonempty_whitespace_tokens
from strata.operators import bloom
from strata.plans.bloom import corpus_filter
from strata.plans.corpus import corpus
from strata.session import work_path
from strata.streaming import io
from strata.streaming.words import final_interval_counts


def interval_token_counts(
    lines: DataFrame, interval: str = "3 seconds"
) -> DataFrame:
    """Non-empty whitespace tokens counted per arrival interval."""
    tokens = lines.select(
        F.window("received_at", interval).alias("interval"),
        F.explode(nonempty_whitespace_tokens(F.col("value"))).alias("word"),
    )
    counts = tokens.groupBy("interval", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("interval.start").alias("batch_start"), "word", "count")


def start_new_words(
    lines: DataFrame, bloom_filter: bloom.BloomFilter, out_dir: str, checkpoint: str,
    trigger: dict | None = None, interval: str = "3 seconds",
):
    """Start the stream; writes ``(batch_start, word, count)`` of rejected tokens."""
    trigger = trigger or {"processingTime": interval}
    write = io.batch_writer(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = interval_token_counts(batch, interval).persist()
        try:
            answers = bloom.probe(bloom_filter, counts.select("word"))
            rejected = counts.join(answers, "word").filter(~F.col("might_contain"))
            write(rejected.select("batch_start", "word", "count"), batch_id)
        finally:
            counts.unpersist()

    return (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def final_new_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected tokens of every interval over all micro-batches."""
    return final_interval_counts(spark, out_dir)


def stream_words_not_in_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``stream_lines`` against the corpus filter; words it rejects per interval."""
    base = work_path(spark, "stream_words_not_in_corpus")
    built, _vocab, _n = corpus_filter(spark, corpus(spark, tables_dir))
    bloom.save(built, f"{base}/filter")
    stored = bloom.load(spark, f"{base}/filter")
    query = start_new_words(
        io.table_stream(spark, tables_dir, "stream_lines"), stored, f"{base}/out",
        f"{base}/checkpoint", {"availableNow": True},
    )
    io.run_until_caught_up(query)
    return final_new_words(spark, f"{base}/out")
