"""Tokenizing expressions shared by the word, keyword, Bloom and stream jobs.

All of them are plain Spark column expressions, so they run inside
whole-stage code generation and work unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CRLF first so that it counts as one break.
LINE_BREAK = r"\r\n|\r|\n"
# One or more whitespace characters, Unicode aware.
WHITESPACE_RUN = r"(?U)\s+"
SPACE = " "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_trimmed(text: Column, trimmed: Column, separator: str) -> Column:
    """Tokens of ``text`` the way a JVM ``String.split`` cuts it.

    ``trimmed`` is the text without its trailing separators.  Leading and inner
    empty tokens are kept, trailing ones are dropped, an empty string gives
    ``[""]`` and a string of separators only gives ``[]``.  Null gives null.
    """
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator))
    )


def space_tokens(line) -> Column:
    """Tokens of a line split on single spaces, JVM split rules."""
    return _split_trimmed(_col(line), F.rtrim(_col(line)), SPACE)


def whitespace_tokens(text) -> Column:
    """Tokens of a text split on runs of whitespace, JVM split rules.

    A leading run yields one leading ``""`` token; trailing whitespace none.
    The trailing run is matched from its first character only and without
    backtracking, so long runs of whitespace take linear time.
    """
    trimmed = F.regexp_replace(_col(text), r"(?U)(?<!\s)\s++\z", "")
    return _split_trimmed(_col(text), trimmed, WHITESPACE_RUN)


def nonempty_whitespace_tokens(text) -> Column:
    """Whitespace tokens without the empty ones."""
    return F.filter(whitespace_tokens(text), lambda t: t != "")


def text_lines(text) -> Column:
    """Lines of a whole text cut at LF, CRLF or CR.

    A terminator at the very end adds no line and an empty text has no lines,
    as when a file is read line by line.
    """
    text = _col(text)
    body = F.regexp_replace(text, rf"(?:{LINE_BREAK})\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK)
    )


def collapse_whitespace(text) -> Column:
    """Every run of whitespace becomes one space; outer spaces are removed."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))
