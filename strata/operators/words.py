"""Word frequencies, vocabularies and exact membership over text.

A corpus is a DataFrame ``(path, text)`` of whole documents, or ``value`` of
lines.  Tokens are exploded once into a single ``word`` column and counted
by a hash aggregate whose map-side partial step folds frequent words (``the``,
``""``) before the shuffle, so a hot word never gathers its raw occurrences
on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import space_tokens, text_lines, whitespace_tokens


def document_space_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` rows: each document cut into lines, each line split on spaces."""
    lines = docs.select(F.explode(text_lines(F.col(text))).alias("line"))
    return lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))


def line_space_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word`` rows of a DataFrame of single lines split on spaces."""
    return lines.select(F.explode(space_tokens(F.col(value))).alias("word"))


def count_words(tokens: DataFrame, count: str = "count") -> DataFrame:
    """Frequency of every distinct ``word``."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias(count))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Frequency of every space-separated token over all lines of all documents."""
    return count_words(document_space_tokens(docs, text))


def top_words(docs: DataFrame, n: int = 10, text: str = "text") -> DataFrame:
    """The ``n`` most frequent tokens, ties to the smaller token, ranked from 1."""
    order = [F.desc("count"), F.asc("word")]
    top = word_count(docs, text).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count"
    )


def vocabulary_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` rows: whole documents split on runs of whitespace."""
    return docs.select(F.explode(whitespace_tokens(F.col(text))).alias("word"))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct whitespace tokens of the corpus with their ``occurrences``."""
    return count_words(vocabulary_tokens(docs, text), "occurrences")


def probe_table(spark, words: Sequence[str]) -> DataFrame:
    """A one-column ``word`` table of the given probe words, duplicates removed."""
    literal = F.array(*[F.lit(w) for w in dict.fromkeys(words)])
    return spark.range(1).select(F.explode(literal).alias("word"))


def exact_membership(probes: DataFrame, words: DataFrame, flag: str = "present") -> DataFrame:
    """Each probe ``word`` with a flag telling whether it occurs in ``words``.

    ``words`` may hold repeats; it is reduced to the distinct words that are
    probed (a semi join) before the flagging left join, so the vocabulary is
    never collected anywhere.
    """
    distinct_probes = probes.select("word").distinct()
    found = (
        words.select("word")
        .join(distinct_probes, "word", "left_semi")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return distinct_probes.join(found, "word", "left").select(
        "word", F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )
