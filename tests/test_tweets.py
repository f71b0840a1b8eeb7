"""Tweet decoding, activity views and message encoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from oracle import assert_same, duck

from strata.functions.dates import parse_tweet_date
from strata.operators import tweets as tw
from strata.plans import tweets
from strata.sources import records

CASES = [
    (tweets.decode_tweet_messages, tweets.DECODE_TWEET_MESSAGES_SQL),
    (tweets.tweets_per_user, tweets.TWEETS_PER_USER_SQL),
    (tweets.top_tweet_users, tweets.TOP_TWEET_USERS_SQL),
    (tweets.tweets_per_day, tweets.TWEETS_PER_DAY_SQL),
    (tweets.user_tweets_per_day, tweets.USER_TWEETS_PER_DAY_SQL),
    (tweets.tweets_per_user_day, tweets.TWEETS_PER_USER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_tweet_dates(spark):
    df = spark.createDataFrame(
        [("Mon Apr 06 22:19:45 PDT 2009",), ("Tue Jan 06 22:19:45 PST 2009",), ("junk",),
         ("n/a",), (None,)],
        "d string",
    )
    got = [r[0] for r in df.select(parse_tweet_date(df["d"])).collect()]
    assert got[0] == dt.datetime(2009, 4, 7, 5, 19, 45)
    assert got[1] == dt.datetime(2009, 1, 7, 6, 19, 45)
    assert got[2:] == [None, None, None]


def test_decode_malformed(spark):
    # Made-up payloads for the test, one truncated and one with a bad count.
    values = [b'{"id": "7", "date": "Mon Apr 06 22:19:45 PDT 2009", "user": "kit", '
              b'"text": "hi, there", "retweets": 3}',
              b'{"id": "8", "date": "Mon Apr 06 2',
              b'{"id": "x9", "user": "kit", "retweets": "many"}',
              b'{"id": 5, "user": 5, "text": true, "retweets": "4"}', b'{"id": "1"} x', b'{"id": "1"},{"id": "2"}', b'[{"id": "1"}]', None]
    msgs = spark.createDataFrame(
        [(v, 0, i) for i, v in enumerate(values)], "value binary, partition int, offset long"
    )
    rows = records.decode_tweets(msgs).orderBy("offset").collect()
    assert rows[0]["id"] == 7 and rows[0]["text"] == "hi, there" and rows[0]["retweets"] == 3
    assert all(rows[1][c] is None for c in ["id", "user", "text", "retweets", "date"])
    assert tuple(rows[3])[2:] == (5, None, None, 4, None)
    assert all(tuple(r)[2:] == (None,) * 5 for r in rows[4:])
    assert rows[2]["id"] is None and rows[2]["user"] == "kit" and rows[2]["retweets"] is None


def test_publish_messages(spark, odd_dir):
    pub = tweets.tweet_archive_publish(spark, odd_dir)
    rows = pub.collect()
    archive = tweets.read_table(spark, odd_dir, "tweet_archive").count()
    assert len(rows) == archive
    for r in rows[:500]:
        obj = json.loads(r["value"])
        assert set(obj) == {"id", "date", "user", "text", "retweets"}
        assert obj["text"] == r["text"] and 0 <= obj["retweets"] <= 9
    again = {r["id"]: r["retweets"] for r in tweets.tweet_archive_publish(spark, odd_dir).collect()}
    assert all(again[r["id"]] == r["retweets"] for r in rows)


def test_rank_covers_top_users(spark, sf001):
    counts = tw.tweets_per_user(tweets.decoded(spark, sf001))
    ranked = tw.users_with_rank(counts, 20)
    assert ranked.count() == counts.count()
    assert sorted(r["rank"] for r in ranked.collect() if r["rank"] is not None) == list(range(1, 21))
