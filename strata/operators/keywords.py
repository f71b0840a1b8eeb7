"""Keyword statistics over timestamped posts.

A post ``(id, created_at, text)`` mentions a keyword when one token of its
lower-cased text, split on runs of whitespace, equals the keyword: ``Rocket``
matches ``rocket``; ``rocket,`` and ``#rocket`` do not; null text matches
nothing.  Keywords are trimmed, lower-cased and deduplicated once.

Every statistic is one pass: the distinct matched keywords of a post are
computed per row (``array_intersect`` against a literal keyword array, so no
join), and only matches are exploded.  Groups per keyword are hot by nature;
their counts use partial aggregation, so no keyword's posts are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import whitespace_tokens


def normalize_keywords(keywords: Sequence[str]) -> list[str]:
    """Trimmed, lower-cased keywords, each once, in first-seen order."""
    return list(dict.fromkeys(k.strip().lower() for k in keywords if k.strip()))


def _keyword_array(keywords: Sequence[str]) -> Column:
    return F.array(*[F.lit(k) for k in normalize_keywords(keywords)]).cast("array<string>")


def matched_keywords(text, keywords: Sequence[str]) -> Column:
    """Distinct keywords among the lower-cased whitespace tokens of ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_intersect(whitespace_tokens(F.lower(text)), _keyword_array(keywords))


def post_day(created_at="created_at") -> Column:
    """``yyyy-MM-dd`` date before the first space of ``created_at``; null if invalid."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    return F.try_to_date(F.substring_index(c, " ", 1), "yyyy-MM-dd")


def parse_posts(posts: DataFrame) -> DataFrame:
    """Typed posts: ``id``, ``day`` and ``text`` unchanged."""
    return posts.select("id", post_day().alias("day"), "text")


def keyword_table(spark, keywords: Sequence[str]) -> DataFrame:
    """The normalized keyword list as a one-column table ``keyword``."""
    return spark.range(1).select(F.explode(_keyword_array(keywords)).alias("keyword"))


def match_keywords(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per post and distinct matched keyword, with day and text."""
    return posts.select(
        F.explode(matched_keywords("text", keywords)).alias("keyword"),
        post_day().alias("day"),
        "text",
    )


def keyword_timeline(
    posts: DataFrame, keywords: Sequence[str], per_text: bool = False
) -> DataFrame:
    """Matching posts per keyword and day, optionally split by distinct text."""
    keys = ["keyword", "day", "text"] if per_text else ["keyword", "day"]
    return match_keywords(posts, keywords).groupBy(*keys).agg(F.count(F.lit(1)).alias("posts"))


def keyword_totals(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Matching posts per keyword, zero for keywords nobody mentions.

    Both sides of the join hold at most one row per keyword, so the keyword
    list, whose size is the caller's, is broadcast.
    """
    counts = match_keywords(posts, keywords).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts")
    )
    table = keyword_table(posts.sparkSession, keywords)
    return F.broadcast(table).join(counts, "keyword", "left").select(
        "keyword", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )


def keyword_day_report(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per keyword: matching posts and distinct non-null days, zeros included."""
    stats = match_keywords(posts, keywords).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("day").alias("days")
    )
    table = keyword_table(posts.sparkSession, keywords)
    return F.broadcast(table).join(stats, "keyword", "left").select(
        "keyword",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
    )


def with_keywords(
    posts: DataFrame, keywords: Sequence[str], n: int = 1, exact: bool = False
) -> DataFrame:
    """Posts mentioning at least (or exactly) ``n`` distinct keywords."""
    hits = F.size(matched_keywords("text", keywords))
    return posts.filter(F.coalesce((hits == n) if exact else (hits >= n), F.lit(False)))


def keyword_share(
    posts: DataFrame, keywords: Sequence[str], n: int = 1, exact: bool = False
) -> DataFrame:
    """One row: all posts, posts with at least (or exactly) ``n`` distinct
    keywords, and their percentage of all posts (null when there are none)."""
    hits = F.size(matched_keywords("text", keywords))
    test = (hits == n) if exact else (hits >= n)
    return posts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(test, F.lit(False))).alias("matching"),
    ).select(
        "total",
        "matching",
        F.try_divide(F.col("matching") * F.lit(100.0), F.col("total")).alias("pct"),
    )


def length_stats(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count, mean and population deviation of word counts of matching posts."""
    matching = posts.filter(F.size(matched_keywords("text", keywords)) > 0)
    words = F.size(whitespace_tokens(F.col("text"))).cast("double")
    return matching.agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(words).alias("mean_words"),
        F.stddev_pop(words).alias("std_words"),
    )
