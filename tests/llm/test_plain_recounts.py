"""Counts and base scores of whole tables against plain Python."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

from strata.llm import language, ngram_model, quality_rules
from strata.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def whole_texts(spark, odd_dir) -> dict[int, str]:
    rows = read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def _repeated_words(words: list[str]) -> int:
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    hit = set()
    for at in range(len(words) - 2):
        if windows[tuple(words[at : at + 3])] > 1:
            hit.update(range(at, at + 3))
    return len(hit)


def test_quality_rules_count_every_text(spark, odd_dir, whole_texts):
    found = {r.doc_id: r for r in quality_rules.document_quality_rules(spark, odd_dir).collect()}
    assert found.keys() == whole_texts.keys()
    for key, text in whole_texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = _repeated_words(words)
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated, failed)
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == want, key
        assert not (failed and row.kept)


def test_base_scores_equal_a_plain_word_count(spark, odd_dir, whole_texts):
    found = {r.doc_id: r for r in ngram_model.document_likelihoods(spark, odd_dir).collect()}
    assert found.keys() == whole_texts.keys()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {key: [*WORD.findall(text.translate(lower)), ""] for key, text in whole_texts.items()}
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in tokens}
    counts = Counter(t for key, own in tokens.items() if not held_out[key] for t in own)
    total = counts.total()
    for key, own in tokens.items():
        row = found[key]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[key], len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score < 0


def test_languages_are_undetermined_without_letters_only(spark, odd_dir, whole_texts):
    found = {r.doc_id: r for r in language.document_languages(spark, odd_dir).collect()}
    assert found.keys() == whole_texts.keys()
    for key, text in whole_texts.items():
        row = found[key]
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text))
        assert 0 <= row.score <= 1 and row.held_out == (zlib.crc32(str(key).encode()) % 3 == 1)
