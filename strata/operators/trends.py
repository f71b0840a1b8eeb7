"""Words that one day's tweets use far more than those of other days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import nonempty_whitespace_tokens


def trending_words(tweets: DataFrame, n: int = 10) -> DataFrame:
    """``day, rank, word, tweets, score`` of the ``n`` most unusual words of each day.

    ``tweets`` has ``day`` and ``text``; rows without a day are left out. A word
    counts once per tweet, lower-cased. Its score is the log-likelihood gain of
    the day's own rate over the rate of all days; ties go to the smaller word.
    Tweets are folded to one count per word and day before anything is ranked,
    and a day's words are cut to the best ``n`` before they meet.
    """
    dated = tweets.where("day IS NOT NULL")
    words = F.explode(F.array_distinct(nonempty_whitespace_tokens(F.lower("text"))))
    counts = dated.select("day", words.alias("word")).groupBy("word", "day").agg(F.count("*").alias("tweets"))
    everywhere = F.sum("tweets").over(Window.partitionBy("word"))
    # One row per calendar day, so this table stays small.
    days = dated.groupBy("day").agg(F.count("*").alias("_day"))
    days = days.withColumn("_all", F.sum("_day").over(Window.partitionBy(F.lit(0))))
    met = counts.withColumn("_word", everywhere).join(F.broadcast(days), "day")
    seen, usual = F.col("tweets"), F.col("_word") * F.col("_day") / F.col("_all")
    score = F.round(seen * F.log(seen / usual) - seen + usual, 6)
    scored = met.where(seen > usual).withColumn("score", score).where("score > 0")
    order = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "word", "tweets", "score")
