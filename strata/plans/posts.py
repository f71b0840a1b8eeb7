"""Keyword statistics jobs over the post table ``timeline_posts``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import keywords as kw
from strata.session import read_table
from strata.sources import formats

KEYWORDS = ["rocket", "solar", "battery"]
# The totals report also lists a keyword that no post mentions.
KEYWORDS_WITH_ABSENT = KEYWORDS + ["zeppelin"]

POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timeline_posts")


def parse_timeline_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts: id, day and text."""
    return kw.parse_posts(posts(spark, tables_dir))


_DAY = "CAST(try_strptime(split_part(created_at, ' ', 1), '%Y-%m-%d') AS DATE)"
_MATCHED = (
    r"list_distinct(list_filter(string_split_regex(lower(text), '\s+'),"
    " lambda x: x IN ('rocket', 'solar', 'battery')))"
)

PARSE_TIMELINE_POSTS_SQL = f"SELECT id, {_DAY} AS day, text FROM timeline_posts"


def keyword_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning each keyword per day."""
    return kw.keyword_timeline(posts(spark, tables_dir), KEYWORDS)


_MATCHES_SQL = f"""
matches AS (
  SELECT unnest({_MATCHED}) AS keyword, {_DAY} AS day, text FROM timeline_posts)
"""

KEYWORD_TIMELINE_SQL = (
    "WITH" + _MATCHES_SQL
    + "SELECT keyword, day, CAST(count(*) AS BIGINT) AS posts FROM matches GROUP BY ALL"
)


def keyword_timeline_per_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword timeline split by distinct post text."""
    return kw.keyword_timeline(posts(spark, tables_dir), KEYWORDS, per_text=True)


KEYWORD_TIMELINE_PER_TEXT_SQL = (
    "WITH" + _MATCHES_SQL
    + "SELECT keyword, day, text, CAST(count(*) AS BIGINT) AS posts FROM matches GROUP BY ALL"
)


def keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning each keyword, zero included."""
    return kw.keyword_totals(posts(spark, tables_dir), KEYWORDS_WITH_ABSENT)


KEYWORD_TOTALS_SQL = (
    "WITH" + _MATCHES_SQL
    + """, kws(keyword) AS (VALUES ('rocket'), ('solar'), ('battery'), ('zeppelin'))
SELECT k.keyword, CAST(count(m.keyword) AS BIGINT) AS posts
FROM kws k LEFT JOIN matches m ON m.keyword = k.keyword GROUP BY k.keyword"""
)


def keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: matching posts and distinct days."""
    return kw.keyword_day_report(posts(spark, tables_dir), KEYWORDS)


KEYWORD_REPORT_SQL = (
    "WITH" + _MATCHES_SQL
    + """, kws(keyword) AS (VALUES ('rocket'), ('solar'), ('battery'))
SELECT k.keyword, CAST(count(m.keyword) AS BIGINT) AS posts,
       CAST(count(DISTINCT m.day) AS BIGINT) AS days
FROM kws k LEFT JOIN matches m ON m.keyword = k.keyword GROUP BY k.keyword"""
)


def _share_sql(condition: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(coalesce({condition}, false)) AS BIGINT) AS matching,
       100.0 * count_if(coalesce({condition}, false)) / NULLIF(count(*), 0) AS pct
FROM timeline_posts"""


def any_keyword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning at least one keyword, and their share."""
    return kw.keyword_share(posts(spark, tables_dir), KEYWORDS, 1)


ANY_KEYWORD_SHARE_SQL = _share_sql(f"len({_MATCHED}) >= 1")


def multi_keyword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning two or more distinct keywords, and their share."""
    return kw.keyword_share(posts(spark, tables_dir), KEYWORDS, 2)


MULTI_KEYWORD_SHARE_SQL = _share_sql(f"len({_MATCHED}) >= 2")


def exactly_two_keyword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning exactly two distinct keywords, and their share."""
    return kw.keyword_share(posts(spark, tables_dir), KEYWORDS, 2, exact=True)


EXACTLY_TWO_KEYWORD_SHARE_SQL = _share_sql(f"len({_MATCHED}) = 2")


def keyword_post_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of word counts of matching posts."""
    return kw.length_stats(posts(spark, tables_dir), KEYWORDS)


KEYWORD_POST_LENGTH_STATS_SQL = rf"""
WITH kept AS (
  SELECT CAST(CASE WHEN text = '' THEN 1
                   WHEN regexp_replace(text, '\s+$', '') = '' THEN 0
                   ELSE len(string_split_regex(regexp_replace(text, '\s+$', ''), '\s+'))
              END AS DOUBLE) AS n
  FROM timeline_posts WHERE len({_MATCHED}) > 0)
SELECT CAST(count(*) AS BIGINT) AS posts, avg(n) AS mean_words, stddev_pop(n) AS std_words FROM kept
"""


def run_keyword_report(
    spark: SparkSession, posts_csv: str, keywords: list[str], header: bool = True
) -> dict[str, DataFrame]:
    """The keyword job from a quoted posts CSV and a keyword list.

    Returns every report by name: per-keyword summary, daily timelines in
    ascending day order, the shares of posts with any and with two or more
    keywords, and the length statistics of matching posts.
    """
    raw = formats.read_csv(spark, posts_csv, POST_SCHEMA, header=header)
    return {
        "summary": kw.keyword_day_report(raw, keywords),
        "timeline": kw.keyword_timeline(raw, keywords).orderBy("keyword", "day"),
        "any_share": kw.keyword_share(raw, keywords, 1),
        "two_or_more_share": kw.keyword_share(raw, keywords, 2),
        "length_stats": kw.length_stats(raw, keywords),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keyword statistics of posts")
    parser.add_argument("posts_csv")
    parser.add_argument("keywords", nargs="+")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("keyword-report").getOrCreate()
    for name, df in run_keyword_report(spark, args.posts_csv, args.keywords).items():
        print(name)
        df.show(truncate=False)


if __name__ == "__main__":
    main()
