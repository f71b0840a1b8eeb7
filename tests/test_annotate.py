"""Annotation stages: SQL statements of the same results and brute-force checks."""

from __future__ import annotations

import re

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.operators import annotate as an
from strata.plans import annotate

CASES = [
    (annotate.clean_documents, annotate.CLEAN_DOCUMENTS_SQL),
    (annotate.split_sentences, annotate.SPLIT_SENTENCES_SQL),
    (annotate.tokenize_documents, annotate.TOKENIZE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _docs(spark, texts):
    return spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(texts)], "path string, text string")


def test_offsets_slice_back(spark):
    # Made-up text for the test, with an e-mail token, marks and an emoji.
    text = "  Ada Reed sent an E-mail.\tShe livs in  Northby!  Café 🚀 ok?  "
    cleaned = an.clean_documents(_docs(spark, [text]))
    clean = cleaned.first()["text"]
    assert clean == "Ada Reed sent an E-mail. She livs in Northby! Café 🚀 ok?"
    sentences = an.split_sentences(an.by_document(cleaned)).orderBy("sentence").collect()
    assert [s["text"] for s in sentences] == [
        "Ada Reed sent an E-mail.", "She livs in Northby!", "Café 🚀 ok?"
    ]
    assert all(clean[s["begin"]: s["end"] + 1] == s["text"] for s in sentences)
    tokens = an.tokenize(an.by_document(cleaned)).orderBy("token").collect()
    assert [t["result"] for t in tokens][:6] == ["Ada", "Reed", "sent", "an", "E-mail", "."]
    assert all(clean[t["begin"]: t["end"] + 1] == t["result"] for t in tokens)
    assert [t["sentence"] for t in tokens if t["result"] == "Northby"] == [1]


def test_empty_document(spark):
    cleaned = an.by_document(an.clean_documents(_docs(spark, [" \n\t "])))
    assert an.split_sentences(cleaned).count() == 0 and an.tokenize(cleaned).count() == 0


def test_spelling_matches_brute_force(spark, sf001):
    tokens = [r["result"] for r in annotate._tokens(spark, sf001).select("result").collect()]
    letters = re.compile(r"^[^\W\d_]+$")
    freq: dict[str, int] = {}
    for t in tokens:
        if letters.match(t):
            freq[t.lower()] = freq.get(t.lower(), 0) + 1
    dictionary = {w: n for w, n in freq.items() if n >= 5}
    unknown = sorted({t for t in tokens if letters.match(t) and len(t) >= 4 and t.lower() not in dictionary})
    got = {r["token"]: (r["correction"], r["distance"])
           for r in annotate.correct_spelling(spark, sf001).collect()}
    assert set(got) == set(unknown)
    alphabet = sorted(set("".join(dictionary)))
    one_away: dict[str, list[str]] = {}
    for w in dictionary:
        for e in _one_edit(w, alphabet):
            one_away.setdefault(e, []).append(w)
    expected = {}
    for t in unknown[::8]:  # the plain search is slow
        low = t.lower()
        found, distance = one_away.get(low, []), 1
        if not found:
            found, distance = [w for e in _one_edit(low, alphabet) for w in one_away.get(e, [])], 2
        best = min(found, key=lambda w: (-dictionary[w], w), default=None)
        expected[t] = (best, distance if best else None)
    assert {t: got[t] for t in expected} == expected


def _one_edit(word: str, alphabet: list[str]) -> set[str]:
    """Every string one insertion, deletion, substitution or swap away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
        | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    )


def test_edits_count_swaps(spark):
    pairs = [
        ("acress", "actress", 1), ("teh", "the", 1), ("caéf", "café", 1), ("abcd", "badc", 2), ("ca", "abc", 2),
        ("abc", "ca", 2), ("a", "b", 1), ("abc", "cab", 2), ("kitten", "sitting", 3), ("abcdef", "badcfe", 3),
    ]
    rows = spark.createDataFrame(pairs, "a string, b string, edits int")
    one, two = (an.within_edits(F.col("a"), F.col("b"), n).alias(f"w{n}") for n in (1, 2))
    assert all((r.w1, r.w2) == (r.edits <= 1, r.edits <= 2) for r in rows.select("edits", one, two).collect())


def test_one_nested_row_per_sentence(spark):
    # Made-up text for the test: one sentence of 3,000 words and a short one.
    docs = _docs(spark, ["word " * 3000 + "end. Next one."])
    names = spark.createDataFrame([("Next", "LOC")], "phrase string, label string")
    rows = annotate.run_annotation(docs, names)["nested"].orderBy("sentence").collect()
    assert [len(r["tokens"]) for r in rows] == [3002, 3]
    assert [t["token"] for r in rows for t in r["tokens"]] == list(range(3005))
    assert rows[1]["tokens"][0]["metadata"] == {"sentence": "1", "corrected": "Next", "tag": "B-LOC"}


def test_entities_by_longest_match(spark):
    names = spark.createDataFrame(
        [("Ada", "PER"), ("Ada Reed", "PER"), ("Reed Mills", "ORG"), ("Northby", "LOC")],
        "phrase string, label string",
    )
    # Made-up sentence for the test.
    docs = _docs(spark, ["Ada Reed Mills went to Northby. Northby"])
    tokens = an.tokenize(an.by_document(an.clean_documents(docs)))
    matches = an.entity_matches(tokens, names)
    tags = [r["tag"] for r in an.tag_tokens(tokens, matches).orderBy("token").collect()]
    assert tags == ["B-PER", "I-PER", "O", "O", "O", "B-LOC", "O", "B-LOC"]
    spans = [(r["chunk"], r["sentence"], r["begin"], r["end"], r["label"], r["result"])
             for r in an.chunks(matches).orderBy("chunk").collect()]
    assert spans == [(0, 0, 0, 7, "PER", "Ada Reed"), (1, 0, 23, 29, "LOC", "Northby"),
                     (2, 1, 32, 38, "LOC", "Northby")]


def _brute_force_tags(tokens, phrases):
    """Greedy longest match per sentence, written plainly."""
    out = {}
    by_sentence = {}
    for t in tokens:
        by_sentence.setdefault((t["path"], t["sentence"]), []).append(t)
    longest = max(len(p) for p in phrases)
    for toks in by_sentence.values():
        toks.sort(key=lambda t: t["token"])
        i = 0
        while i < len(toks):
            best = None
            for n in range(min(longest, len(toks) - i), 0, -1):
                key = tuple(t["result"] for t in toks[i:i + n])
                if key in phrases:
                    best = (n, phrases[key])
                    break
            if best:
                n, label = best
                for k in range(n):
                    out[(toks[i + k]["path"], toks[i + k]["token"])] = ("B-" if k == 0 else "I-") + label
                i += n
            else:
                out[(toks[i]["path"], toks[i]["token"])] = "O"
                i += 1
    return out


def test_tags_match_brute_force(spark, sf001):
    tokens = annotate._tokens(spark, sf001)
    name_rows = annotate.names(spark, sf001).collect()
    piece = re.compile(r"e-mail|[\w']+|\S", re.IGNORECASE)
    phrases = {tuple(piece.findall(r["phrase"])): r["label"] for r in name_rows}
    expected = _brute_force_tags(tokens.collect(), phrases)
    got = {(r["path"], r["token"]): r["tag"] for r in annotate.tag_entities(spark, sf001).collect()}
    assert got == expected
    chunks = annotate.chunk_entities(spark, sf001).collect()
    texts = {r["phrase"] for r in name_rows}
    assert chunks and all(c["result"] in texts for c in chunks)


def test_document_summary(spark, odd_dir):
    summary = {r["path"]: r for r in annotate.annotate_documents(spark, odd_dir).collect()}
    tokens = annotate._tokens(spark, odd_dir)
    counts = {r["path"]: r["count"] for r in tokens.groupBy("path").count().collect()}
    assert set(summary) == set(counts)
    assert all(summary[p]["tokens"] == n for p, n in counts.items())
    chunks = annotate.chunk_entities(spark, odd_dir)
    assert sum(len(r["entities"]) for r in summary.values()) == chunks.count()
    fixes = annotate.correct_spelling(spark, odd_dir).filter(F.col("correction").isNotNull())
    changed = tokens.join(fixes.withColumnRenamed("token", "result"), "result").count()
    assert sum(r["corrected"] for r in summary.values()) == changed


def test_word_vectors(spark, sf0001):
    vectors = annotate.word_vectors(spark, sf0001)
    rows = vectors.limit(200).collect()
    assert rows and all(len(r["embedding"]) == an.VECTOR_SIZE for r in rows)
    assert vectors.count() == annotate._tokens(spark, sf0001).count()


def test_vectors_follow_contexts(spark):
    # Made-up sentences for the test: "cat" and "dog" share every context.
    text = " ".join(["the cat sat down.", "the dog sat down.", "a big red tree."] * 6)
    tokens = an.tokenize(an.by_document(an.clean_documents(_docs(spark, [text]))))
    corrected = tokens.withColumn("corrected", F.col("result"))
    vectors = {r["word"]: r["vector"] for r in an.fit_word_vectors(corrected).collect()}
    assert set(vectors) >= {"cat", "dog", "tree", "the"}
    assert all(len(v) == an.VECTOR_SIZE for v in vectors.values())

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b))

    assert cos(vectors["cat"], vectors["dog"]) > 0.99
    assert cos(vectors["cat"], vectors["dog"]) > cos(vectors["cat"], vectors["tree"])
    assert abs(cos(vectors["the"], vectors["the"]) - 1.0) < 1e-5


def test_overlapping_matches_resolve_left_to_right(spark):
    names = spark.createDataFrame(
        [("Ash Bay", "PER"), ("Bay Cove", "ORG"), ("Cove Dale", "LOC")], "phrase string, label string"
    )
    # Made-up sentence for the test: three overlapping two-token names.
    docs = _docs(spark, ["Ash Bay Cove Dale End"])
    tokens = an.tokenize(an.by_document(an.clean_documents(docs)))
    tags = [r["tag"] for r in an.tag_tokens(tokens, an.entity_matches(tokens, names)).orderBy("token").collect()]
    assert tags == ["B-PER", "I-PER", "B-LOC", "I-LOC", "O"]
