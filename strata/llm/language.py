"""Language identification in two steps: first the family, then the language.

Texts are seen as frequencies of hashed two- and three-byte letter sequences.
Linear support vector machines choose the language family; within a family,
one machine per pair of languages votes, so that closely related languages are
told apart by what differs between those two alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import blocks, string_bytes
from strata.session import read_table

#: Language families by ISO 639-1 code. Any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa sa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

DIMENSIONS = 4096
#: Documents per language that the machines are fitted on, at most (about).
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Case folded; everything that is no letter becomes a space.
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def _sequences(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the two- and three-byte sequences that start at each byte."""
    b = np.append(_FOLD[data], np.uint32([0x20, 0x20]))
    pair = b[:-2] | b[1:-1] << np.uint32(8)
    triple = (pair | b[2:] << np.uint32(16)) + np.uint32(0x1000001)
    spread, shift = np.uint32(2654435761), np.uint32(32 - (DIMENSIONS - 1).bit_length())
    return pair * spread >> shift, triple * spread >> shift


def _frequencies(texts: pa.Array) -> np.ndarray:
    """One row per text: the mean number of each feature per byte."""
    data, edges = string_bytes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(edges)) * DIMENSIONS
    size = len(texts) * DIMENSIONS
    found = sum(np.bincount(row + feature, minlength=size) for feature in _sequences(data))
    return (found.reshape(len(texts), DIMENSIONS) / np.maximum(np.diff(edges), 1)[:, None]).astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, edges = string_bytes(texts)
    total = np.append(0, np.cumsum(_LETTER[data]))
    found = total[edges[1:]] > total[edges[:-1]]
    for i in np.flatnonzero(~found & (np.diff(edges) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def fit_linear_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 10.0, steps: int = 120) -> np.ndarray:
    """Weights and bias (last) of a squared-hinge support vector machine.

    Both classes weigh the same. Solved by accelerated gradient descent.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    cost = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    cost *= 2 * penalty
    v = np.ones(x.shape[1], np.float32)
    for _ in range(8):  # largest curvature, by power iteration
        v = x.T @ (cost * (x @ (v / np.linalg.norm(v))))
    rate = 1 / (1 + 1.1 * np.linalg.norm(v))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - x.T @ (cost * y * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Linear functions for families, then for pairs of languages in a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # DIMENSIONS x (families + pairs)
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text, ``und`` without a letter."""
        names, scores = [], [np.zeros(0)]
        for _, block in blocks(texts):
            data, edges = string_bytes(block)
            total = np.zeros((len(data) + 1, self.weights.shape[1]), np.float64)
            np.cumsum(sum(self.weights[f] for f in _sequences(data)), axis=0, dtype=np.float64, out=total[1:])
            margins = (total[edges[1:]] - total[edges[:-1]]) / np.maximum(np.diff(edges), 1)[:, None] + self.bias
            found, score = self._decide(margins)
            letters = _has_letter(block)
            names += [name if ok else UNDETERMINED for name, ok in zip(found, letters, strict=True)]
            scores.append(np.where(letters, score, 0.0))
        return names, np.concatenate(scores)

    def _decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = len(self.families)
        if not k:
            return np.full(len(margins), UNDETERMINED, object), np.zeros(len(margins))
        family = margins[:, :k].argmax(axis=1)
        names = np.full(len(margins), "", object)
        sure = margins[:, :k].max(axis=1) if k > 1 else np.full(len(margins), np.inf)
        for f, languages in enumerate(self.families):
            votes = np.zeros((len(margins), len(languages)))
            worst = np.full(votes.shape, np.inf)
            for at, (a, b) in enumerate(self.pairs, k):
                if a in languages:
                    i, j = languages.index(a), languages.index(b)
                    votes[:, i] += margins[:, at] > 0
                    votes[:, j] += margins[:, at] <= 0
                    worst[:, i] = np.minimum(worst[:, i], margins[:, at])
                    worst[:, j] = np.minimum(worst[:, j], -margins[:, at])
            best = (votes + np.tanh(np.clip(worst, -50, 50)) / 4).argmax(axis=1)
            own = family == f
            names[own] = np.array(languages, object)[best[own]]
            sure[own] = np.minimum(sure[own], worst[np.arange(len(best)), best][own])
        return names, 1 / (1 + np.exp(-3 * np.clip(sure, -10, 10)))


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit on ``labelled``; rows with a null text or language teach nothing.

    At most about ``sample_per_language`` texts of each language are used, as
    feature rows of fixed size. The choice hashes the text, so it does not
    depend on partitions.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()
    share = rows.groupBy("lang").agg((F.lit(1e6 * sample_per_language) / F.count("*")).alias("share"))
    # One row per language, so the choice is made where the texts are read.
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang")
            for at, block in blocks(texts):
                vectors = [row.tobytes() for row in _frequencies(block)]
                yield pa.RecordBatch.from_pydict({"lang": langs.slice(at, len(block)), "vector": vectors})

    sample = chosen.select("text", "lang").mapInArrow(measure, "lang string, vector binary").toPandas()
    langs = sample["lang"].to_numpy(object)
    x = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(len(langs), DIMENSIONS)
    known = sorted(set(langs))
    grouped: dict[str, list[str]] = {}
    for code in known:
        grouped.setdefault(_FAMILY_OF.get(code, code), []).append(code)
    families = [grouped[name] for name in sorted(grouped)]
    pairs = [pair for family in families for pair in combinations(family, 2)]
    scale = 1 / (x.std(axis=0) + 1e-4) / np.sqrt(DIMENSIONS) if len(x) else np.ones(DIMENSIONS)
    x = x * scale.astype(np.float32)
    tasks = [(np.isin(langs, f), np.ones(len(langs), bool)) for f in families]
    tasks += [(langs == a, np.isin(langs, (a, b))) for a, b in pairs]
    fitted = [fit_linear_svm(x[rows], positive[rows]) for positive, rows in tasks]
    table = np.array(fitted, np.float32).reshape(len(tasks), DIMENSIONS + 1).T
    return LanguageModel(families, pairs, (table[:-1] * scale[:, None]).astype(np.float32), table[-1])


def identify_languages(
    documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row of ``documents``.

    The whole text is read and nothing but the text. Null texts and texts
    without a letter get ``und`` and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["key", "l", "s"])

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {kind}, l string, s double").toDF(key, "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    ``held_out`` marks the third, chosen by a checksum of the id, that the
    model never sees in training.
    """
    documents = read_table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    model = fit_language_model(documents.where(fold != 1))
    found = identify_languages(documents, model)
    return found.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
