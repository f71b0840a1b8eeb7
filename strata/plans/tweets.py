"""Tweet feed jobs: decoding the message topic and the activity views.

``tweet_messages`` is the message topic as a stream source delivers it
(binary JSON ``value`` with ``partition`` and ``offset``); ``tweet_archive`` is
the raw archive.  The batch views here are the dashboard's queries over the
stored feed; ``strata.streaming.tweets`` keeps the same views current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_tweet_date, utc_day
from strata.operators import trends
from strata.operators import tweets as tw
from strata.session import read_table
from strata.sources import records

DASHBOARD_USER = "relaywire_daily"


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_tweets(read_table(spark, tables_dir, "tweet_messages"))


def decode_tweet_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tweets, one per message."""
    return decoded(spark, tables_dir)


# Messages decode to nulls throughout unless the value is one JSON object.
DECODED_SQL = r"""
raw AS (SELECT partition, "offset", decode(value) AS s FROM tweet_messages),
obj AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS s FROM raw),
fields AS (
  SELECT partition, "offset",
         json_extract_string(s, '$.id') AS id, json_extract_string(s, '$.user') AS "user",
         json_extract_string(s, '$.text') AS text,
         json_extract_string(s, '$.retweets') AS retweets, json_extract_string(s, '$.date') AS d
  FROM obj),
decoded AS (
  SELECT partition, "offset", TRY_CAST(id AS BIGINT) AS id, "user", text,
         TRY_CAST(retweets AS INTEGER) AS retweets,
         CASE WHEN regexp_matches(d, '^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} PDT \d{4}$')
                THEN try_strptime(substr(d, 5), '%b %d %H:%M:%S PDT %Y') + INTERVAL 7 HOUR
              WHEN regexp_matches(d, '^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} PST \d{4}$')
                THEN try_strptime(substr(d, 5), '%b %d %H:%M:%S PST %Y') + INTERVAL 8 HOUR
         END AS date
  FROM fields)
"""

DECODE_TWEET_MESSAGES_SQL = "WITH" + DECODED_SQL + "SELECT * FROM decoded"


def tweets_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tweets per user."""
    return tw.tweets_per_user(decoded(spark, tables_dir))


TWEETS_PER_USER_SQL = (
    "WITH" + DECODED_SQL
    + 'SELECT "user", CAST(count(*) AS BIGINT) AS tweets FROM decoded GROUP BY "user"'
)


def top_tweet_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most active users."""
    return tw.top_users(decoded(spark, tables_dir), 20)


TOP_TWEET_USERS_SQL = (
    "WITH" + DECODED_SQL
    + """, counted AS (SELECT "user", count(*) AS tweets FROM decoded GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, "user" ASC NULLS LAST) AS INTEGER) AS rank,
       "user", CAST(tweets AS BIGINT) AS tweets
FROM counted ORDER BY rank LIMIT 20"""
)


def tweets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tweets per UTC day."""
    return tw.tweets_per_day(decoded(spark, tables_dir)).orderBy("day")


TWEETS_PER_DAY_SQL = (
    "WITH" + DECODED_SQL
    + "SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS tweets FROM decoded GROUP BY 1"
)


def user_tweets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One user's stored tweets per UTC day."""
    return tw.user_tweets_per_day(decoded(spark, tables_dir), DASHBOARD_USER).orderBy("day")


USER_TWEETS_PER_DAY_SQL = (
    "WITH" + DECODED_SQL
    + """SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS tweets
FROM decoded WHERE "user" = 'relaywire_daily' GROUP BY 1"""
)


def tweets_per_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tweets per user and UTC day."""
    return tw.tweets_per_user_day(decoded(spark, tables_dir))


TWEETS_PER_USER_DAY_SQL = (
    "WITH" + DECODED_SQL
    + """SELECT "user", CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS tweets
FROM decoded GROUP BY 1, 2"""
)


def tweet_archive_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows as JSON tweet messages with a synthetic retweet count."""
    return tw.encode_tweet_messages(read_table(spark, tables_dir, "tweet_archive"))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each day that tweets used far more than on other days."""
    archive = read_table(spark, tables_dir, "tweet_archive")
    return trends.trending_words(archive.select(utc_day(parse_tweet_date(F.col("date"))).alias("day"), "text"))


# PDT is seven hours behind UTC, PST eight.
TRENDING_WORDS_SQL = r"""
WITH tweets AS (
  SELECT CAST(try_strptime(regexp_replace(date, '^\w+ | P[DS]T', '', 'g'), '%b %d %H:%M:%S %Y')
              + to_hours(CASE WHEN date LIKE '% PST %' THEN 8 ELSE 7 END) AS DATE) AS day,
         list_distinct(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda w: w <> '')) AS words
  FROM tweet_archive),
days AS (SELECT day, count(*) AS tweets, sum(count(*)) OVER () AS total FROM tweets WHERE day IS NOT NULL GROUP BY day),
counts AS (
  SELECT day, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY word) AS everywhere
  FROM (SELECT day, unnest(words) AS word FROM tweets WHERE day IS NOT NULL) GROUP BY day, word),
expected AS (SELECT day, word, n, everywhere * tweets / total AS e FROM counts JOIN days USING (day)),
scored AS (SELECT day, word, n, round(n * ln(n / e) - n + e, 6) AS score FROM expected WHERE n > e),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n AS tweets, score FROM ranked WHERE rank <= 10
"""
