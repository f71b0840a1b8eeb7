"""Tweet feed streams: stream results equal the batch views; restarts are clean."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.operators import tweets as tw
from strata.plans import tweets as batch_tweets
from strata.streaming import io
from strata.streaming import tweets as st

CASES = [
    (st.tweet_stream_ingest, st.TWEET_STREAM_INGEST_SQL),
    (st.live_user_activity, st.LIVE_USER_ACTIVITY_SQL),
    (st.live_daily_activity, st.LIVE_DAILY_ACTIVITY_SQL),
    (st.tweet_feed_to_dashboard, st.TWEET_FEED_TO_DASHBOARD_SQL),
    (st.tweet_dashboard_views, st.TWEET_DASHBOARD_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_ingest_restart_has_no_gaps_or_duplicates(spark, sf001):
    base = tempfile.mkdtemp(prefix="strata-ingest-")
    messages = spark.read.parquet(os.path.join(sf001, "tweet_messages.parquet"))
    topic = f"{base}/topic"
    halves = messages.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(f"{topic}/part=a")
    schema = messages.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{topic}/*")
        q = st.start_ingest(stream, f"{base}/store", f"{base}/ckpt", {"availableNow": True})
        io.run_until_caught_up(q)

    run()
    first = st.read_store(spark, f"{base}/store").count()
    assert first == halves[0].count()
    run()  # nothing new: the checkpoint makes this a no-op
    assert st.read_store(spark, f"{base}/store").count() == first
    halves[1].write.parquet(f"{topic}/part=b")
    run()
    store = st.read_store(spark, f"{base}/store")
    assert store.count() == messages.count()
    assert store.select("partition", "offset").distinct().count() == messages.count()


def test_live_views_equal_batch_views(spark, sf001):
    decoded = batch_tweets.decoded(spark, sf001)
    batch_days = tw.tweets_per_day(decoded)
    live_days = st.live_daily_activity(spark, sf001)
    assert batch_days.exceptAll(live_days).count() == 0
    assert live_days.exceptAll(batch_days).count() == 0
    top = batch_tweets.top_tweet_users(spark, sf001).select("user", "tweets", F.col("rank").cast("int"))
    live_top = st.live_user_activity(spark, sf001).filter("rank is not null").select("user", "tweets", "rank")
    assert top.exceptAll(live_top).count() == 0 and live_top.count() == 20


def test_live_counts_continue_after_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="strata-live-")
    messages = spark.read.parquet(os.path.join(sf001, "tweet_messages.parquet"))
    first, second = messages.randomSplit([0.5, 0.5], seed=5)
    first.write.parquet(f"{base}/topic/part=a")

    def run():
        stream = spark.readStream.schema(messages.schema).parquet(f"{base}/topic/*")
        q = st.start_user_activity(stream, f"{base}/out", f"{base}/ckpt", {"availableNow": True})
        io.run_until_caught_up(q)
        return io.latest_snapshot(spark, f"{base}/out", st.USER_COUNT_SCHEMA)

    before = {r["user"]: r["tweets"] for r in run().collect()}
    second.write.parquet(f"{base}/topic/part=b")
    after = run()
    expected = tw.tweets_per_user(batch_tweets.decoded(spark, sf001))
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0
    grown = {r["user"]: r["tweets"] for r in after.collect()}
    assert all(grown[u] >= n for u, n in before.items())


def test_archive_to_dashboard_from_the_command(spark, capsys):
    base = tempfile.mkdtemp(prefix="strata-feed-")
    # Made-up archive lines for the test.
    day = "Tue May 05 08:00:00 PDT 2009"
    lines = [f'"0","{i}","{day}","NO_QUERY","{user}","hello, ""{i}"""' for i, user in enumerate(["ada", "ada", "bo"])]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{base}/archive")
    for _ in range(2):  # a second start adds nothing
        st.main([f"{base}/store", f"{base}/ckpt", "--folder", f"{base}/topic", "--archive", f"{base}/archive",
                 "--dashboard", "ada", "--once"])
    views = [v.collect() for v in st.dashboard_views(spark, f"{base}/store", "ada").values()]
    assert [(r["rank"], r["user"], r["tweets"]) for r in views[0]] == [(1, "ada", 2), (2, "bo", 1)]
    assert [[(str(r["day"]), r["tweets"]) for r in v] for v in views[1:]] == [[("2009-05-05", 3)], [("2009-05-05", 2)]]
    assert "tweets of ada per day" in capsys.readouterr().out
