"""Tweet activity views and the archive-to-message encoding.

Decoded tweets carry ``partition, offset, id, user, text, retweets, date``
with ``date`` a UTC instant.  Days are UTC calendar days whatever the session
zone.  The same functions serve the batch views over a stored feed and the
streaming views that keep them current (see ``strata.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_day

DEFAULT_RETWEET_SEED = 11


def with_day(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("day", utc_day(F.col("date")))


def tweets_per_user(tweets: DataFrame) -> DataFrame:
    """Tweets per exact user value; a null user is one group."""
    return tweets.groupBy("user").agg(F.count(F.lit(1)).alias("tweets"))


def rank_users(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most tweets, ties to the smaller name, null last."""
    order = [F.desc("tweets"), F.asc_nulls_last("user")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "user", "tweets"
    )


def top_users(tweets: DataFrame, n: int = 20) -> DataFrame:
    return rank_users(tweets_per_user(tweets), n)


def users_with_rank(counts: DataFrame, n: int = 20) -> DataFrame:
    """Every user with its count and its rank among the top ``n`` (null elsewhere).

    The ranked table has at most ``n`` rows, so it is broadcast to the join.
    """
    ranked = rank_users(counts, n).select(F.col("user").alias("_ranked_user"), "rank")
    joined = counts.join(
        F.broadcast(ranked), F.col("user").eqNullSafe(F.col("_ranked_user")), "left"
    )
    return joined.select("user", "tweets", F.col("rank").cast("int").alias("rank"))


def tweets_per_day(tweets: DataFrame) -> DataFrame:
    """Tweets per UTC day; undated tweets form a null-day row."""
    return with_day(tweets).groupBy("day").agg(F.count(F.lit(1)).alias("tweets"))


def user_tweets_per_day(tweets: DataFrame, user: str) -> DataFrame:
    """One user's tweets per UTC day (user matched exactly)."""
    return tweets_per_day(tweets.filter(F.col("user") == F.lit(user)))


def tweets_per_user_day(tweets: DataFrame) -> DataFrame:
    """Tweets per user and UTC day, every user at once."""
    return with_day(tweets).groupBy("user", "day").agg(F.count(F.lit(1)).alias("tweets"))


def activity_views(tweets: DataFrame, user: str, n: int = 20) -> DataFrame:
    """The dashboard's views as one table: ``view, rank, user, day, tweets``.

    ``top_users`` ranks the ``n`` busiest users, ``days`` counts tweets per UTC
    day, and ``user_days`` those of one ``user``. Fields foreign to a view are null.
    """
    daily = tweets_per_user_day(tweets)
    views = {
        "top_users": top_users(tweets, n),
        "days": daily.groupBy("day").agg(F.sum("tweets").alias("tweets")),
        "user_days": daily.filter(F.col("user") == F.lit(user)),
    }
    columns = {"rank": "int", "user": "string", "day": "date", "tweets": "long"}
    parts = [
        rows.select(
            F.lit(view).alias("view"),
            *[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()],
        )
        for view, rows in views.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def synthetic_retweets(tweet_id, seed: int = DEFAULT_RETWEET_SEED):
    """A retweet count in 0..9 derived from the id and a seed (repeatable)."""
    return F.pmod(F.xxhash64(F.lit(seed), tweet_id), F.lit(10)).cast("int")


def encode_tweet_messages(archive: DataFrame, seed: int = DEFAULT_RETWEET_SEED) -> DataFrame:
    """Archive rows to tweet messages: ``id, date, user, text, retweets, value``.

    ``value`` is the JSON object with exactly the keys id, date, user, text
    (strings) and retweets (a number).
    """
    fields = archive.select(
        "id", "date", "user", "text", synthetic_retweets(F.col("id"), seed).alias("retweets")
    )
    payload = F.to_json(F.struct("id", "date", "user", "text", "retweets"),
                        {"ignoreNullFields": "false"})
    return fields.withColumn("value", payload)


def as_topic_records(messages: DataFrame, topic: str, partitions: int, batch: int = 0) -> DataFrame:
    """Messages laid out as message-topic records.

    Rows are spread over ``partitions`` by a hash of the payload's id, and
    each topic partition numbers its records by position, as a broker assigns
    offsets.  Later batches of messages have higher numbers.  Columns: ``key, value, topic, partition, offset,
    timestamp, timestampType``.
    """
    spread = messages.repartition(partitions, F.col("id"))
    numbered = spread.withColumn("_mid", F.monotonically_increasing_id())
    return numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + (batch << 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
