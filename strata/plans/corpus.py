"""Word-count and vocabulary jobs over the text corpus table ``corpus_files``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from strata.operators import words
from strata.session import read_table
from strata.sources import formats

# The eight probe words of the membership report.
PROBE_WORDS = ["rocket", "the", "café", "Marrowgate", "zqxjvw", "kalo", "Orbitals", "ixquoxx"]


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every space-separated token over all corpus lines."""
    return words.word_count(corpus(spark, tables_dir))


# Lines end at CRLF, CR or LF; a final terminator adds no line.  Tokens split on
# single spaces; trailing empty tokens are dropped and an empty line is one ''.
_LINES_SQL = r"""
lines AS (
  SELECT unnest(CASE WHEN text = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
                END) AS line
  FROM corpus_files),
tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ')
                END) AS word
  FROM lines)
"""

WORD_COUNT_SQL = (
    "WITH" + _LINES_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"
)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent space-separated tokens."""
    return words.top_words(corpus(spark, tables_dir), 10)


TOP_WORDS_SQL = (
    "WITH"
    + _LINES_SQL
    + """, counted AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, CAST(count AS BIGINT) AS count
FROM counted ORDER BY rank LIMIT 10"""
)


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whitespace-separated words of the corpus with occurrences."""
    return words.vocabulary(corpus(spark, tables_dir))


# Whole texts split on whitespace runs; a leading run gives one '' token,
# trailing whitespace none.
_VOCAB_SQL = r"""
vocab_tokens AS (
  SELECT unnest(CASE WHEN text = '' THEN ['']
                     WHEN regexp_replace(text, '\s+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(text, '\s+$', ''), '\s+')
                END) AS word
  FROM corpus_files)
"""

CORPUS_VOCABULARY_SQL = (
    "WITH"
    + _VOCAB_SQL
    + "SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM vocab_tokens GROUP BY word"
)


def exact_word_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each of the eight probe words occurs in the corpus exactly."""
    probes = words.probe_table(spark, PROBE_WORDS)
    return words.exact_membership(probes, words.vocabulary_tokens(corpus(spark, tables_dir)))


EXACT_WORD_MEMBERSHIP_SQL = (
    "WITH"
    + _VOCAB_SQL
    + """, probes(word) AS (VALUES ('rocket'), ('the'), ('café'), ('Marrowgate'), ('zqxjvw'),
                               ('kalo'), ('Orbitals'), ('ixquoxx'))
SELECT p.word, p.word IN (SELECT word FROM vocab_tokens) AS present FROM probes p"""
)


def main(argv: list[str] | None = None) -> None:
    """Count words of text files read line by line; optionally save word,count lines."""
    parser = argparse.ArgumentParser(description="Word count of text files")
    parser.add_argument("input")
    parser.add_argument("--out", help="folder for word,count text lines")
    parser.add_argument("--top", type=int, default=10)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("word-count").getOrCreate()
    counts = words.count_words(words.line_space_tokens(formats.read_lines(spark, args.input)))
    if args.out:
        formats.write_lines(counts, args.out, ["word", "count"])
    counts.orderBy("word").show(args.top, truncate=False)


if __name__ == "__main__":
    main()
