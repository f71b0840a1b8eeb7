"""Find names that no list has, by what known names look like and where they stand.

Known names found in the corpus are the examples. A logistic regression learns
from the form of a word, its ending, the words that several names share
("Partners", first names) and its neighbours how likely each tag is: outside
a name, at its begin or inside, for each label. The best sequence of tags for
a whole sentence then gives the spans. A name from the list always keeps its
place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.annotate import entity_matches, phrase_tokens, tag_tokens
from strata.session import cut_lineage

#: Examples that the model is fitted on, at most; further ones are left out by a hash of their place.
EXAMPLES = 400_000
#: Lower-case words outside names are many and alike: one in so many is an example.
PLAIN_STEP = 8
FEATURES = 1 << 13

CAPITAL = r"^\p{Lu}"


@dataclass
class NameTagger:
    """A fitted model with the list it was learned from. ``tags`` are in the order of the model's classes."""

    model: LogisticRegressionModel
    names: DataFrame
    tags: list[str]

    def save(self, folder: str) -> None:
        """Write the model and its list to a new folder."""
        self.model.write().save(f"{folder}/model")
        self.names.write.parquet(f"{folder}/names")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NameTagger:
        names = spark.read.parquet(f"{folder}/names")
        return cls(LogisticRegressionModel.load(f"{folder}/model"), names, _tags(names))


def _tags(names: DataFrame) -> list[str]:
    labels = sorted(r.label for r in names.select("label").where("label is not null").distinct().collect())
    return ["O", *(f"{place}-{label}" for label in labels for place in "BI")]


def _described(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """``tokens`` with ``seen``, the array of what a model may look at."""
    parts = names.select(F.explode(F.array_distinct(phrase_tokens(F.col("phrase")))).alias("result"))
    shared = parts.groupBy("result").agg(F.count("*").alias("n")).where("n > 1").select("result", F.lit(True).alias("shared"))
    order = Window.partitionBy("path", "sentence").orderBy("token")
    word = F.col("result")
    form = (
        F.when(word.rlike(r"^\p{Lu}+$") & (F.length(word) > 1), "upper").when(word.rlike(CAPITAL), "capital")
        .when(word.rlike(r"^\p{L}"), "lower").when(word.rlike(r"\d"), "digit").otherwise(word)
    )
    known = F.when(F.col("shared"), word)
    place = tokens.join(shared, "result", "left").select(
        *tokens.columns, form.alias("form"), known.alias("known"), (F.row_number().over(order) == 1).alias("first")
    )

    def near(column: str, steps: int) -> Column:
        return F.coalesce(F.lag(column, steps).over(order), F.lit("-"))

    def fact(name: str, *values: Column) -> Column:
        return F.concat_ws("=", F.lit(name), *[F.coalesce(v.cast("string"), F.lit("-")) for v in values])

    facts = [
        fact("form", F.col("form"), F.col("first")), fact("known", F.col("known")),
        *(fact(f"end{n}", F.col("form"), F.right(word, F.lit(n))) for n in (2, 3, 4)),
        fact("around", near("form", 1), F.col("form"), near("form", -1)),
        fact("around first", F.col("first"), F.col("form"), near("form", -1), near("known", -1)),
        fact("before", near("form", 1), near("known", 1)), fact("after", near("form", -1), near("known", -1)),
        fact("pair", F.col("known"), near("known", -1)), fact("pair before", near("known", 1), F.col("known")),
    ]
    return place.select(*tokens.columns, "form", "first", F.array(*facts).alias("seen"))


def _vectors(described: DataFrame) -> DataFrame:
    return HashingTF(inputCol="seen", outputCol="features", numFeatures=FEATURES, binary=True).transform(described)


def learn_names(tokens: DataFrame, names: DataFrame) -> NameTagger:
    """Learn from the ``names`` (``phrase, label``) that occur in the tokens.

    A capitalised word within a sentence that belongs to no listed name may be
    the very name that is looked for, so it is no example of either kind.
    """
    tags = _tags(names)
    labelled = tag_tokens(tokens, entity_matches(tokens, names)).select("path", "token", "tag")
    rows = _described(tokens, names).join(labelled, ["path", "token"])
    turn = F.xxhash64("path", "token")
    unclear = (F.col("tag") == "O") & F.col("form").isin("capital", "upper") & ~F.col("first")
    plain = (F.col("tag") == "O") & ~F.col("form").isin("capital", "upper")
    examples = cut_lineage(rows.where(~unclear & (~plain | (F.pmod(turn, F.lit(PLAIN_STEP)) == 0))).select("path", "token", "seen", "tag"))
    share = min(1.0, EXAMPLES / max(examples.count(), 1))
    numbers = F.create_map(*[F.lit(x) for i, tag in enumerate(tags) for x in (tag, float(i))])
    used = examples.where(F.pmod(F.xxhash64("token", "path"), F.lit(1_000_000)) < share * 1_000_000)
    # One example of each tag without any facts fixes the number of classes.
    fixed = used.sparkSession.createDataFrame([([], tag) for tag in tags], "seen array<string>, tag string")
    data = _vectors(used.select("seen", "tag").union(fixed)).select("features", numbers[F.col("tag")].alias("label"))
    model = LogisticRegression(family="multinomial", maxIter=20, regParam=1e-4, standardization=False).fit(cut_lineage(data))
    return NameTagger(model, names, tags)


def best_tags(chances: np.ndarray, tags: list[str], fixed: list[str | None]) -> list[str]:
    """The likeliest sequence in which every name starts with its begin tag.

    ``fixed`` has the tag of words in listed names; no other name runs into or out of those.
    """
    inside = np.array([t.startswith("I-") for t in tags])
    follows = np.zeros((len(tags), len(tags)))
    for j, tag in enumerate(tags):
        if inside[j]:
            follows[:, j] = [0 if t[2:] == tag[2:] and t != "O" else -np.inf for t in tags]
    scores = np.log(np.maximum(chances, 1e-12))
    for i, tag in enumerate(fixed):
        if tag is not None:
            scores[i] = np.where(np.array(tags) == tag, 0, -np.inf)
        elif i and fixed[i - 1] is not None:
            scores[i, inside] = -np.inf
    total, back = np.where(inside, -np.inf, scores[0]), []
    for own in scores[1:]:
        paths = total[:, None] + follows
        back.append(paths.argmax(axis=0))
        total = paths.max(axis=0) + own
    at = [int(total.argmax())]
    for step in reversed(back):
        at.append(int(step[at[-1]]))
    return [tags[i] for i in reversed(at)]


def find_names(tokens: DataFrame, tagger: NameTagger) -> DataFrame:
    """``path, begin, end, label, result`` of every name in the tokens, listed or not."""
    listed = tag_tokens(tokens, entity_matches(tokens, tagger.names)).where("tag != 'O'").select("path", "token", "tag")
    scored = tagger.model.transform(_vectors(_described(tokens, tagger.names)))
    word = F.struct("token", "begin", "end", "result", "tag", vector_to_array("probability").alias("chances"))
    sentences = scored.join(listed, ["path", "token"], "left").groupBy("path", "sentence").agg(F.array_sort(
        F.collect_list(word), lambda a, b: F.signum(a["token"] - b["token"]).cast("int")
    ).alias("words"))
    tags = tagger.tags

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = words.as_py()
                found = best_tags(np.array([w["chances"] for w in own]), tags, [w["tag"] for w in own])
                for w, tag in zip(own, found, strict=True):
                    if tag[0] == "B":
                        rows.append([path, w["begin"], w["end"], tag[2:], w["result"]])
                    elif tag[0] == "I":
                        gap = " " if w["begin"] > rows[-1][2] + 1 else ""
                        rows[-1][2], rows[-1][4] = w["end"], rows[-1][4] + gap + w["result"]
            if rows:
                kinds = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["path", "begin", "end", "label", "result"]
    return sentences.select("path", "words").mapInArrow(spans, "path string, begin int, end int, label string, result string")
