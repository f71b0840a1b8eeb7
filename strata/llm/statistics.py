"""Per-document text statistics, computed for a whole Arrow column at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.llm.words import ASCII_SPACE, blocks, mix, repeated, string_bytes, windows, words_of

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_digits", "n_punctuation", "n_lines", "n_distinct_words", "n_echoes",
)
SYMBOLS = b"#*$%&|<>"


def _in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CLASSES = {
    "n_symbols": _in(SYMBOLS),
    "n_upper": _in(bytes(range(0x41, 0x5B))),
    "n_digits": _in(b"0123456789"),
    "n_punctuation": _in(b".,;:!?'\"()-"),
}
_WORD_CHARACTER = np.array([b not in ASCII_SPACE and b & 0xC0 != 0x80 for b in range(256)])


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _block_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = words_of(texts, ASCII_SPACE)
    data, edges = string_bytes(texts)
    out = {name: _per_text(table[data], edges) for name, table in _CLASSES.items()}
    out["word_chars"] = _per_text(_WORD_CHARACTER[data], edges)
    out["n_words"] = words.counts
    rows, size = words.rows(), len(words.hashes)
    at, hashes = windows(words, 3)
    own = mix(np.arange(len(texts), dtype=np.uint64))  # keeps equal words of different texts apart
    twice = repeated(hashes ^ own[rows[at]])
    covered = np.zeros(size, bool)
    for step in range(3):
        covered[at[twice] + step] = True
    out["n_repeat_words"] = _per_text(covered, words.first)
    keys = words.hashes ^ own[rows]
    order = np.argsort(keys)
    fresh = np.ones(size, bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    out["n_distinct_words"] = np.bincount(rows[order[fresh]], minlength=len(texts))
    echo = np.zeros(size, bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    out["n_echoes"] = _per_text(echo, words.first)
    out["n_dup_lines"] = np.array([_repeated_lines(t.as_py()) for t in texts], np.int64)
    out["n_lines"] = _per_text(data == 10, edges) + 1
    return out


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The integer ``COUNTS`` of every text; a null text counts as empty.

    Words are runs outside ASCII white space. ``n_repeat_words`` counts words
    inside three-word windows found twice or more in the text, the first
    included; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_echoes`` words equal to the word before.
    """
    parts = [_block_counts(block) for _, block in blocks(texts)]
    return {
        name: np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64)
        for name in COUNTS
    }


#: Scale-free statistics made from the counts, as (numerator, denominator).
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "mean_word_chars": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "log_words")


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per document; a ratio over nothing is 0."""
    columns = [counts[a] / np.maximum(counts[b], 1) for a, b in RATIOS.values()]
    return np.stack([*columns, np.log1p(counts["n_words"])], axis=1).astype(np.float64)
