"""Word and keyword jobs against DuckDB, plus tokenizer and keyword edge cases."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.functions.text import space_tokens, text_lines, whitespace_tokens
from strata.operators import keywords as kw
from strata.operators import words
from strata.plans import corpus, posts

CASES = [
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.corpus_vocabulary, corpus.CORPUS_VOCABULARY_SQL),
    (corpus.exact_word_membership, corpus.EXACT_WORD_MEMBERSHIP_SQL),
    (posts.parse_timeline_posts, posts.PARSE_TIMELINE_POSTS_SQL),
    (posts.keyword_timeline, posts.KEYWORD_TIMELINE_SQL),
    (posts.keyword_timeline_per_text, posts.KEYWORD_TIMELINE_PER_TEXT_SQL),
    (posts.keyword_totals, posts.KEYWORD_TOTALS_SQL),
    (posts.keyword_report, posts.KEYWORD_REPORT_SQL),
    (posts.any_keyword_share, posts.ANY_KEYWORD_SHARE_SQL),
    (posts.multi_keyword_share, posts.MULTI_KEYWORD_SHARE_SQL),
    (posts.exactly_two_keyword_share, posts.EXACTLY_TWO_KEYWORD_SHARE_SQL),
    (posts.keyword_post_length_stats, posts.KEYWORD_POST_LENGTH_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_space_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("a\tb ",)], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"]]


def test_whitespace_tokens_and_lines(spark):
    df = spark.createDataFrame([("\t x  y \n",), ("a\r\nb\rc\n",), ("",), ("\n",)], "v string")
    rows = df.select(whitespace_tokens("v").alias("w"), text_lines("v").alias("l")).collect()
    assert rows[0]["w"] == ["", "x", "y"]
    assert rows[1]["l"] == ["a", "b", "c"]
    assert rows[2]["l"] == [] and rows[3]["l"] == [""]


def test_word_count_brute_force(spark, odd_dir):
    # Python's str.split(" ") keeps trailing empties; strip them like the JVM does.
    docs = corpus.corpus(spark, odd_dir)
    expected: dict[str, int] = {}
    for (text,) in docs.select("text").collect():
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if text.endswith(("\n", "\r")):
            lines = lines[:-1]
        if text == "":
            lines = []
        for line in lines:
            parts = line.split(" ")
            while parts and parts[-1] == "" and line != "":
                parts.pop()
            for p in parts:
                expected[p] = expected.get(p, 0) + 1
    got = {r["word"]: r["count"] for r in words.word_count(docs).collect()}
    assert got == expected


def test_keyword_rules(spark):
    data = spark.createDataFrame(
        [(1, "2024-01-01 10:00:00", "A b c"), (2, "2024-01-01 11:00:00", "a b"),
         (3, "2024-01-02 10:00:00", "a a"), (4, "bad", "a, x"), (5, None, None)],
        "id long, created_at string, text string",
    )
    keys = ["a", "b", " c ", "A"]
    share = kw.keyword_share(data, keys, 1).first()
    assert (share["total"], share["matching"]) == (5, 3)
    assert share["pct"] == pytest.approx(60.0)
    assert kw.keyword_share(data, keys, 2).first()["matching"] == 2
    assert kw.keyword_share(data, keys, 2, exact=True).first()["matching"] == 1
    totals = {r["keyword"]: r["posts"] for r in kw.keyword_totals(data, keys).collect()}
    assert totals == {"a": 3, "b": 2, "c": 1}
    stats = kw.length_stats(data, ["b"]).first()
    assert stats["posts"] == 2 and stats["mean_words"] == 2.5
    assert stats["std_words"] == pytest.approx(0.5)


def test_timeline_per_text(spark):
    data = spark.createDataFrame(
        [(1, "2024-01-01 1", "a x"), (2, "2024-01-01 2", "a x"), (3, "2024-01-01 3", "a y")],
        "id long, created_at string, text string",
    )
    assert [r["posts"] for r in kw.keyword_timeline(data, ["a"]).collect()] == [3]
    per_text = kw.keyword_timeline(data, ["a"], per_text=True)
    assert sorted(r["posts"] for r in per_text.collect()) == [1, 2]


def test_empty_posts_give_null_share(spark):
    empty = spark.createDataFrame([], "id long, created_at string, text string")
    row = kw.keyword_share(empty, ["a"]).first()
    assert row["total"] == 0 and row["pct"] is None
    stats = kw.length_stats(empty, ["a"]).first()
    assert stats["posts"] == 0 and stats["mean_words"] is None


def test_membership_flags(spark):
    docs = spark.createDataFrame([("p", "The cat\tsat café")], "path string, text string")
    probes = words.probe_table(spark, ["cat", "the", "café", "dog"])
    got = {r["word"]: r["present"] for r in
           words.exact_membership(probes, words.vocabulary_tokens(docs)).collect()}
    assert got == {"cat": True, "the": False, "café": True, "dog": False}
    assert docs.select(F.lit(1)).count() == 1


def test_no_keywords_match_nothing(spark):
    data = spark.createDataFrame([(1, "2024-01-01 1", "a b")], "id long, created_at string, text string")
    row = kw.keyword_share(data, []).first()
    assert (row["total"], row["matching"]) == (1, 0)
    assert kw.keyword_totals(data, []).count() == 0
