"""The tweet feed: archive to message topic to stream store to activity views.

* ``start_publishing`` turns archive rows into keyless JSON messages on a
  topic, each row once however often it is started.
* ``start_ingest`` subscribes to the topic once, decodes each message and
  feeds both the console and the tweet store from that single read.  The
  store is appended per micro-batch, partitioned by UTC day, with each batch
  in its own folder so a replayed batch overwrites itself: a restart resumes
  from the checkpoint without gaps or duplicate rows.
* ``start_user_activity`` / ``start_daily_activity`` keep the dashboard's
  per-user and per-day counts current (complete mode, state in the
  checkpoint).

Without a live broker the topic is a folder of Parquet files in the topic
record layout, replayed as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import utc_day
from strata.operators import tweets as tw
from strata.plans.tweets import DASHBOARD_USER, DECODE_TWEET_MESSAGES_SQL, DECODED_SQL, TWEETS_PER_DAY_SQL
from strata.session import read_table, work_path
from strata.sources import records
from strata.streaming import io, merged

TOPIC = "tweets"

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
)
STORED_TWEET_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)
USER_COUNT_SCHEMA = T.StructType(
    [T.StructField("user", T.StringType()), T.StructField("tweets", T.LongType())]
)
DAY_COUNT_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("tweets", T.LongType())]
)


# --------------------------------------------------------------------------- publish


def publish(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Send ``value`` strings to a message topic as keyless UTF-8 records."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def start_publishing(
    archive: DataFrame, checkpoint: str, folder: str | None = None, servers: str | None = None,
    topic: str = TOPIC, partitions: int = 8, trigger: dict | None = None,
):
    """Publish a stream of archive rows, each once over all starts with this ``checkpoint``.

    The messages go to the topic of ``servers``, or to ``folder`` as topic
    records in Parquet. A broker may get the last batch twice after a failure;
    the folder does not.
    """

    def send(batch: DataFrame, number: int) -> None:
        if servers:
            publish(batch, servers, topic)
        else:
            io.write_once(tw.as_topic_records(batch, topic, partitions, number), folder, f"batch-{number}")

    return (
        tw.encode_tweet_messages(archive).writeStream.foreachBatch(send)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The records that :func:`start_publishing` lays out in ``folder``, as a stream."""
    return io.folder_stream(spark, f"{folder}/*", TOPIC_SCHEMA)


# --------------------------------------------------------------------------- ingest


def stored_tweets(messages: DataFrame) -> DataFrame:
    """Decoded tweets with their UTC ``day``, the rows of the tweet store."""
    return records.decode_tweets(messages).withColumn("day", utc_day(F.col("date")))


def start_ingest(
    messages: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
    show_rows: int = 0,
):
    """Decode the topic into the store; optionally print each batch too."""
    trigger = trigger or {"processingTime": "5 seconds"}
    sinks = [io.batch_writer(store, partition_by=["day"])]
    if show_rows:
        sinks.insert(0, io.console(show_rows))
    return (
        stored_tweets(messages).writeStream.foreachBatch(io.fan_out(*sinks))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All tweets in the store, each once, also while small files are merged."""
    return merged.read_merged(spark, store, STORED_TWEET_SCHEMA)


# --------------------------------------------------------------------------- live views


def _start_complete(counts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None):
    trigger = trigger or {"processingTime": "10 seconds"}
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(io.batch_writer(out_dir, snapshots=True))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_user_activity(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep per-user tweet counts current."""
    return _start_complete(tw.tweets_per_user(records.decode_tweets(messages)), out_dir, checkpoint, trigger)


def start_daily_activity(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep tweets-per-day counts current."""
    return _start_complete(tw.tweets_per_day(records.decode_tweets(messages)), out_dir, checkpoint, trigger)


def user_activity_view(spark: SparkSession, out_dir: str, n: int = 20) -> DataFrame:
    """Latest per-user counts with the top-``n`` rank."""
    return tw.users_with_rank(io.latest_snapshot(spark, out_dir, USER_COUNT_SCHEMA), n)


def dashboard_views(spark: SparkSession, store: str, user: str, n: int = 20) -> dict[str, DataFrame]:
    """What the dashboard shows of the store as it is now: the ``n`` busiest
    users, tweets per day, and the tweets per day of one ``user``."""
    tweets = read_store(spark, store)
    return {
        "top users": tw.top_users(tweets, n).orderBy("rank"),
        "tweets per day": tw.tweets_per_day(tweets).orderBy("day"),
        f"tweets of {user} per day": tw.user_tweets_per_day(tweets, user).orderBy("day"),
    }


def serve_dashboard(query, spark: SparkSession, store: str, user: str, seconds: int = 10) -> None:
    """Print the views every ``seconds`` while the ingest ``query`` runs, and once after it."""
    running = True
    while running:
        running = not query.awaitTermination(seconds)
        for name, view in dashboard_views(spark, store, user).items():
            print(name)
            view.show(100, truncate=False)


# --------------------------------------------------------------------------- jobs


def tweet_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``tweet_messages`` through the ingest stream; the final store."""
    base = work_path(spark, "tweet_stream_ingest")
    query = start_ingest(
        io.table_stream(spark, tables_dir, "tweet_messages"), f"{base}/store", f"{base}/checkpoint",
        {"availableNow": True}, show_rows=20,
    )
    io.run_until_caught_up(query)
    return read_store(spark, f"{base}/store").drop("day")


def tweet_store_compaction(spark: SparkSession, tables_dir: str, arrivals: int = 12) -> DataFrame:
    """Store ``tweet_messages`` in many small batches while their files are merged.

    Returns the stored tweets of each day and the files that hold them: ``day,
    tweets, files``.
    """
    base = work_path(spark, "tweet_store_compaction")
    messages = read_table(spark, tables_dir, "tweet_messages")
    io.write_feed(messages, f"{base}/feed", "offset", arrivals)
    query = start_ingest(
        io.folder_stream(spark, f"{base}/feed", messages.schema, max_files=1), f"{base}/store", f"{base}/checkpoint",
        {"availableNow": True},
    )
    merged.merge_while_running(query, spark, f"{base}/store", STORED_TWEET_SCHEMA, seconds=1)
    io.run_until_caught_up(query)
    return merged.files_per_day(read_store(spark, f"{base}/store")).withColumnRenamed("rows", "tweets")


def live_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``tweet_messages`` through the per-user view; the final counts and ranks."""
    base = work_path(spark, "live_user_activity")
    query = start_user_activity(
        io.table_stream(spark, tables_dir, "tweet_messages"), f"{base}/out", f"{base}/checkpoint",
        {"availableNow": True},
    )
    io.run_until_caught_up(query)
    return user_activity_view(spark, f"{base}/out", 20)


def live_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay ``tweet_messages`` through the per-day view; the final counts."""
    base = work_path(spark, "live_daily_activity")
    query = start_daily_activity(
        io.table_stream(spark, tables_dir, "tweet_messages"), f"{base}/out", f"{base}/checkpoint",
        {"availableNow": True},
    )
    io.run_until_caught_up(query)
    return io.latest_snapshot(spark, f"{base}/out", DAY_COUNT_SCHEMA)


def _replayed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after ``tweet_archive`` went to the topic and through the ingest."""
    base = work_path(spark, "tweet_feed")
    archive = io.table_stream(spark, tables_dir, "tweet_archive")
    io.run_until_caught_up(start_publishing(archive, f"{base}/published", f"{base}/topic"))
    query = start_ingest(
        topic_folder(spark, f"{base}/topic"), f"{base}/store", f"{base}/checkpoint", {"availableNow": True}
    )
    io.run_until_caught_up(query)
    return read_store(spark, f"{base}/store")


def tweet_feed_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows to the topic, the topic through ingest, the store to tweets per day."""
    return tw.tweets_per_day(_replayed_archive(spark, tables_dir))


def tweet_dashboard_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows to the topic, the topic to the store, the store to all dashboard views."""
    return tw.activity_views(_replayed_archive(spark, tables_dir), DASHBOARD_USER)


TWEET_STORE_COMPACTION_SQL = f"""
SELECT day, tweets, CAST(ceil(tweets / {merged.FILE_ROWS}) AS INTEGER) AS files FROM ({TWEETS_PER_DAY_SQL})
"""

TWEET_STREAM_INGEST_SQL = DECODE_TWEET_MESSAGES_SQL

LIVE_DAILY_ACTIVITY_SQL = TWEETS_PER_DAY_SQL

LIVE_USER_ACTIVITY_SQL = (
    "WITH" + DECODED_SQL
    + """, counted AS (SELECT "user", count(*) AS tweets FROM decoded GROUP BY "user"),
ranked AS (
  SELECT "user", tweets,
         row_number() OVER (ORDER BY tweets DESC, "user" ASC NULLS LAST) AS r FROM counted)
SELECT "user", CAST(tweets AS BIGINT) AS tweets,
       CAST(CASE WHEN r <= 20 THEN r END AS INTEGER) AS rank
FROM ranked"""
)

# Archive dates read with PDT as UTC-7 and PST as UTC-8; anything else is null.
_ARCHIVE_DAYS_SQL = r"""
SELECT "user", CAST(CASE
         WHEN regexp_matches(date, '^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} PDT \d{4}$')
           THEN try_strptime(substr(date, 5), '%b %d %H:%M:%S PDT %Y') + INTERVAL 7 HOUR
         WHEN regexp_matches(date, '^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} PST \d{4}$')
           THEN try_strptime(substr(date, 5), '%b %d %H:%M:%S PST %Y') + INTERVAL 8 HOUR
       END AS DATE) AS day
FROM tweet_archive
"""

TWEET_FEED_TO_DASHBOARD_SQL = f"SELECT day, count(*) AS tweets FROM ({_ARCHIVE_DAYS_SQL}) GROUP BY day"

TWEET_DASHBOARD_VIEWS_SQL = f"""
WITH stored AS ({_ARCHIVE_DAYS_SQL}),
users AS (SELECT "user", count(*) AS tweets FROM stored GROUP BY "user"),
ranked AS (SELECT *, row_number() OVER (ORDER BY tweets DESC, "user" NULLS LAST) AS rank FROM users)
SELECT 'top_users' AS view, CAST(rank AS INTEGER) AS rank, "user", CAST(NULL AS DATE) AS day, tweets
FROM ranked WHERE rank <= 20
UNION ALL SELECT 'days', NULL, NULL, day, count(*) FROM stored GROUP BY day
UNION ALL SELECT 'user_days', NULL, "user", day, count(*) FROM stored
WHERE "user" = '{DASHBOARD_USER}' GROUP BY "user", day
"""


def main(argv: list[str] | None = None) -> None:
    """Ingest the tweet topic into the store until stopped.

    With ``--archive``, archive rows that no earlier start published go to the topic first.
    With ``--dashboard``, the views are printed every 10 seconds meanwhile.
    """
    import argparse

    parser = argparse.ArgumentParser(description="Tweet topic to tweet store")
    parser.add_argument("store")
    parser.add_argument("checkpoint")
    parser.add_argument("--servers", help="message brokers; without them --folder is replayed")
    parser.add_argument("--topic", default=TOPIC)
    parser.add_argument("--folder", help="Parquet folder of topic records")
    parser.add_argument("--archive", help="quoted CSV lines of archived tweets")
    parser.add_argument("--dashboard", metavar="USER", help="show the activity views, with this user's days")
    parser.add_argument("--show", type=int, default=20, help="rows printed per micro-batch")
    parser.add_argument("--once", action="store_true", help="stop when the topic is read")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tweet-ingest").getOrCreate()
    if args.archive:
        lines = spark.readStream.text(args.archive)
        io.run_until_caught_up(start_publishing(
            records.parse_tweet_archive(lines), f"{args.checkpoint}-archive", args.folder, args.servers, args.topic
        ))
        source = None if args.servers else topic_folder(spark, args.folder)
    elif not args.servers:
        source = io.folder_stream(spark, args.folder, spark.read.parquet(args.folder).schema)
    if args.servers:
        source = io.topic_stream(spark, args.servers, args.topic)
    trigger = {"availableNow": True} if args.once else None
    query = start_ingest(source, args.store, args.checkpoint, trigger, show_rows=args.show)
    if args.dashboard is not None:
        serve_dashboard(query, spark, args.store, args.dashboard)
    query.awaitTermination()


if __name__ == "__main__":
    main()
