"""Word counts over a stream of text lines.

* Running counts: one stateful aggregate keyed by word, emitted whole
  (complete mode) on every trigger; the state lives in the checkpoint, so a
  restart continues the counts.
* Per-interval counts: lines are grouped into fixed intervals of their
  arrival time ``received_at`` (3 s by default, aligned to the epoch), and
  counts restart with every interval.  Each micro-batch writes the counts of
  its own lines, and the final view adds them up: no state is kept, and a line
  counts however late it comes.

Lines are ``value`` strings split on single spaces with the JVM split rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import space_tokens
from strata.session import work_path
from strata.streaming import io

WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)
BATCH_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def running_counts(lines: DataFrame) -> DataFrame:
    """Cumulative count of every token over all lines so far."""
    tokens = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def interval_counts(lines: DataFrame, interval: str = "3 seconds") -> DataFrame:
    """Token counts per fixed arrival-time interval ``[t, t + interval)``."""
    tokens = lines.select(
        F.window("received_at", interval).alias("interval"),
        F.explode(space_tokens(F.col("value"))).alias("word"),
    )
    counts = tokens.groupBy("interval", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("interval.start").alias("batch_start"), "word", "count")


def start_running_word_count(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
):
    """Start the running count; every trigger writes the complete table."""
    trigger = trigger or {"processingTime": "5 seconds"}
    return (
        running_counts(lines).writeStream.outputMode("complete")
        .foreachBatch(io.batch_writer(out_dir, snapshots=True))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_interval_word_count(
    lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    interval: str = "3 seconds", delay: str = "10 minutes", mode: str = "update",
):
    """Start the per-interval count.

    In ``update`` mode each trigger writes the counts of the lines it read.  In
    ``append`` mode an interval is written once, when the watermark (latest
    arrival minus ``delay``) has passed its end; lines that come later than
    that are left out.
    """
    trigger = trigger or {"processingTime": interval}
    write = io.batch_writer(out_dir)
    if mode == "append":
        stream = interval_counts(lines.withWatermark("received_at", delay), interval).writeStream.foreachBatch(write)
    else:
        stream = lines.writeStream.foreachBatch(lambda batch, n: write(interval_counts(batch, interval), n))
    return stream.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def final_interval_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count of every (interval, word) over all micro-batches."""
    parts = io.all_batches(spark, out_dir, BATCH_COUNT_SCHEMA)
    return parts.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``stream_lines`` through the running count; the final table."""
    base = work_path(spark, "running_word_count")
    query = start_running_word_count(
        io.table_stream(spark, tables_dir, "stream_lines"), f"{base}/out", f"{base}/checkpoint",
        {"availableNow": True},
    )
    io.run_until_caught_up(query)
    return io.latest_snapshot(spark, f"{base}/out", WORD_COUNT_SCHEMA)


def per_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``stream_lines`` through the 3-second interval count; all intervals."""
    base = work_path(spark, "per_batch_word_count")
    query = start_interval_word_count(
        io.table_stream(spark, tables_dir, "stream_lines"), f"{base}/out", f"{base}/checkpoint",
        {"availableNow": True},
    )
    io.run_until_caught_up(query)
    return final_interval_counts(spark, f"{base}/out")


# Lines split on single spaces with trailing empty tokens dropped, an empty
# line one '' token and a line of spaces none.
_STREAM_TOKENS_SQL = """
tokens AS (
  SELECT received_at,
         unnest(CASE WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ')
                END) AS word
  FROM stream_lines)
"""

RUNNING_WORD_COUNT_SQL = (
    "WITH" + _STREAM_TOKENS_SQL
    + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"
)

PER_BATCH_WORD_COUNT_SQL = (
    "WITH" + _STREAM_TOKENS_SQL
    + """SELECT to_timestamp(floor(epoch(received_at) / 3) * 3) AS batch_start, word,
       CAST(count(*) AS BIGINT) AS count
FROM tokens GROUP BY 1, 2"""
)


def main(argv: list[str] | None = None) -> None:
    """Count words of lines arriving on a socket until stopped."""
    import argparse

    parser = argparse.ArgumentParser(description="Streaming word counts from a socket")
    parser.add_argument("host")
    parser.add_argument("port", type=int)
    parser.add_argument("out_dir")
    parser.add_argument("checkpoint")
    parser.add_argument("--per-interval", action="store_true",
                        help="counts per 3-second arrival interval instead of running totals")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("stream-word-count").getOrCreate()
    lines = io.socket_lines(spark, args.host, args.port)
    if args.per_interval:
        query = start_interval_word_count(lines, args.out_dir, args.checkpoint)
    else:
        query = start_running_word_count(lines, args.out_dir, args.checkpoint)
    query.awaitTermination()


if __name__ == "__main__":
    main()
