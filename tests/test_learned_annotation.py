"""Annotation with saved tables, and names that no list has."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.name_tagger import best_tags
from strata.plans import annotate
from strata.session import work_path
from strata.streaming import annotate as stream
from strata.streaming import io


def rows(df):
    return sorted(map(tuple, df.select("path", "sentences", "tokens", "corrected", F.col("entities").cast("string")).collect()))


def test_new_documents_get_the_same_annotations_by_batch_and_by_stream(spark):
    draw = random.Random(6)
    vocabulary = ["river", "stone", "lantern", "harbour", "window"]

    def text(typo: str) -> str:
        body = " ".join(draw.choices(vocabulary, k=40))
        return f"{body}. Ada Brisk saw the {typo}. {body}"

    known = spark.createDataFrame([(f"a{i}", text("river")) for i in range(4)], "path string, text string")
    new = spark.createDataFrame(
        [("b1", text("lantren")), ("b2", text("harbor")), ("b3", " \n "), ("b4", "zzzz " * 9 + "zzzz")], "path string, text string"
    )
    names = spark.createDataFrame([("Ada Brisk", "PER")], "phrase string, label string")
    base = work_path(spark, "test-annotate")
    annotate.learn_annotation(known, names).save(f"{base}/learned")
    learned = annotate.Learned.load(spark, f"{base}/learned")
    want = rows(annotate.document_summary(annotate.run_annotation(new, learned=learned)))
    assert [r[0] for r in want] == ["b1", "b2", "b3", "b4"] and [r[3] for r in want] == [1, 1, 0, 0]
    assert want[2][1:4] == (0, 0, 0) and "Ada Brisk" in want[0][4]  # 'zzzz' is frequent in a new text only: still unknown

    def run(part):
        new.where(part).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        docs = io.folder_stream(spark, f"{base}/feed", new.schema)
        io.run_until_caught_up(stream.start_annotating(docs, f"{base}/learned", f"{base}/out", f"{base}/checkpoint", {"availableNow": True}))
        return rows(stream.annotated_documents(spark, f"{base}/out"))

    assert run("path > 'b2'") == want[2:]
    assert run("path <= 'b2'") == want  # a second start goes on where the first ended
    vectors = io.all_batches(spark, f"{base}/out/vectors", spark.read.parquet(f"{base}/out/vectors").drop("stream", "batch_id").schema)
    unknown = vectors.where("result = 'zzzz'").select("embedding").first()[0]
    assert len(unknown) == 100 and not any(unknown)


def test_known_half_is_rounded_up(spark):
    for n, known in ((0, 0), (1, 1), (5, 3)):
        docs = spark.createDataFrame([(f"p{i}", "") for i in range(n)], "path string, text string")
        assert [side.count() for side in stream.known_and_new(docs)] == [known, n - known]


def test_best_tags():
    tags = ["O", "B-LOC", "I-LOC", "B-PER", "I-PER"]
    chances = np.array([[0.1, 0.1, 0.0, 0.7, 0.1], [0.1, 0.0, 0.5, 0.0, 0.4], [0.3, 0.1, 0.5, 0.05, 0.05]])
    assert best_tags(chances, tags, [None] * 3) == ["B-PER", "I-PER", "O"]
    assert best_tags(chances, tags, [None, "B-LOC", None]) == ["B-PER", "B-LOC", "O"]
    assert best_tags(chances[:1], tags, [None]) == ["B-PER"]


@pytest.mark.parametrize("folder", ["sf001"])
def test_hidden_names_are_found(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = {(r.path, r.begin, r.end, r.label): r for r in annotate.find_unlisted_names(spark, tables).collect()}
    every = {(r.path, r.begin, r.end, r.label): r.result for r in annotate.chunk_entities(spark, tables).collect()}
    phrases = sorted(r.phrase for r in annotate.names(spark, tables).collect())
    hidden = {k for k, result in every.items() if result in set(phrases[4::5])}
    assert len(hidden) >= 100
    assert len(hidden & found.keys()) >= 0.6 * len(hidden)
    assert len(every.keys() & found.keys()) >= 0.85 * len(found)
    assert all(r.listed == (r.result in set(phrases) - set(phrases[4::5])) for r in found.values())
    spans = sorted(found)
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(spans, spans[1:], strict=False))
