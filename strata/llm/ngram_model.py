"""An interpolated modified Kneser-Ney bigram model over a corpus of any size.

Tasks count the word pairs of their shard and send sorted arrays of hashes and
counts to partitions of the pair space. Each partition adds them up and writes
its part of the model: sorted hash arrays in the shared folder. Scoring tasks
memory-map those files, so the model is neither collected nor held in memory.
A frequent word's pairs are spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared_arrays import map_array, save_array, saved_arrays
from strata.llm.words import ASCII_SPACE, blocks, mix, words_of
from strata.session import read_table, work_path

#: Bytes of text whose pairs a task counts at once.
SHARD_BYTES = 4 << 20
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Of each word: its occurrences, those as context, how many words follow it
#: once, twice, three and four times, how many at all, and how many precede it.
WORD_FIELDS = ("count", "context", "once", "twice", "thrice", "fourth", "following", "preceding")


def _pair_part(before: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    """Partition of a pair; the pairs of one first word use an eighth of all partitions."""
    spread = np.uint64(parts // 8 + 1)
    return ((mix(before) + word % spread) % np.uint64(parts)).astype(np.int64)


def _pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD1342543DE82EF95) + word)


def text_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of the texts with the one before it, and the edges of the texts.

    Tokens are the words in lower case (A-Z), then one end; the first follows a
    start mark. A null text has the end only.
    """
    words = words_of(texts, ASCII_SPACE, fold_case=True)
    token = np.insert(words.hashes, words.first[1:], END)
    edges = words.first + np.arange(len(words.first))
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[edges[:-1]] = START
    return before, token, edges


def _sums(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Distinct keys in order, the last being the main one, and the summed rows of ``values``."""
    if not len(values):
        return keys, values
    order = np.lexsort(keys)
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return tuple(k[new] for k in keys), np.add.reduceat(values[order], np.flatnonzero(new), axis=0)


def _packed(part: np.ndarray, parts: int, arrays: list[np.ndarray]) -> pa.RecordBatch:
    """One row per partition with its share of the arrays, as bytes."""
    order = np.argsort(part.astype(np.int32), kind="stable")
    cut = np.searchsorted(part[order], np.arange(parts + 1))
    own = np.flatnonzero(np.diff(cut))
    arrays = [a[order] for a in arrays]
    columns = [pa.array([a[cut[p] : cut[p + 1]].tobytes() for p in own], pa.binary()) for a in arrays]
    return pa.record_batch([pa.array(own), *columns], ["part", *(f"c{i}" for i in range(len(arrays)))])


def _by_part(batches: Iterator[pa.RecordBatch], kinds: tuple[str, ...]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The joined arrays of each partition number; rows come sorted by it."""
    number, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and row[0] != number:
                yield number, [np.frombuffer(b"".join(c), k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)]
                held = []
            number = row[0]
            held.append(row[1:])
    if held:
        yield number, [np.frombuffer(b"".join(c), k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)]


def _count_pairs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in blocks(batch.column(0), SHARD_BYTES):
            before, token, _ = text_pairs(texts)
            (token, before), count = _sums((token, before), np.ones(len(token), np.int64))
            yield _packed(_pair_part(before, token, parts), parts, [before, token, count])


def _store_pairs(batches: Iterator[pa.RecordBatch], folder: str, word_parts: int) -> Iterator[pa.RecordBatch]:
    """Write the pairs of each partition and pass on what they say about single words."""
    for part, (before, token, count) in _by_part(batches, ("u8", "u8", "i8")):
        (token, before), count = _sums((token, before), count)
        pair = _pair_hash(before, token)
        once = count == 1
        save_array(folder, f"once-{part}", np.sort(pair[once]))
        order = np.argsort(pair[~once])
        save_array(folder, f"pairs-{part}", pair[~once][order])
        save_array(folder, f"counts-{part}", count[~once][order])
        # What the pairs say about their first word, then about their second.
        facts = []
        for own, order in ((before, slice(None)), (token, np.argsort(token, kind="stable"))):
            word, often = own[order], count[order]
            runs = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            total, kinds = np.add.reduceat(often, runs), np.diff(runs, append=len(word))
            none = np.zeros_like(total)
            if own is before:
                some = [np.add.reduceat((often == k).astype(np.int64), runs) for k in range(1, 5)]
                fields = [none, total, *some, kinds, none]
            else:
                fields = [total, *[none] * 6, kinds]
            facts.append([word[runs], *fields])
        word, *fields = (np.concatenate(pair) for pair in zip(*facts, strict=True))
        yield _packed((word % np.uint64(word_parts)).astype(np.int64), word_parts, [word, *fields])


def _store_words(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the words of each partition and report sums over them.

    Each field is stored in the smallest type that holds the partition's values.
    """
    for part, (word, *seen) in _by_part(batches, ("u8", *["i8"] * len(WORD_FIELDS))):
        (word,), table = _sums((word,), np.stack(seen, 1))
        kinds = [(name, np.min_scalar_type(top)) for name, top in zip(WORD_FIELDS, table.max(axis=0), strict=True)]
        fields = np.empty(len(word), kinds)
        for name, column in zip(WORD_FIELDS, table.T, strict=True):
            fields[name] = column
        save_array(folder, f"words-{part}", word)
        save_array(folder, f"fields-{part}", fields)
        preceding = np.bincount(np.minimum(table[:, -1], 5), minlength=6)[1:]
        sums = [*table.sum(axis=0), (table[:, 0] > 0).sum(), *preceding]
        yield pa.RecordBatch.from_pydict({"sums": [[int(n) for n in sums]]})


def discounts(counts: Sequence[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many things occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(float(n), 0.5) for n in counts)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(float(np.clip(d, 0.1, k)) for k, d in enumerate(found, 1))])


@cache
def _mapped(folder: str, name: str) -> np.ndarray:
    return map_array(folder, name)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted array, and which are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class NgramModel:
    """Totals of a model whose arrays lie in ``folder``."""

    folder: str
    parts: int
    word_parts: int
    arrays: frozenset[str]
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_spare: float

    def word_fields(self, words: np.ndarray) -> dict[str, np.ndarray]:
        out = {name: np.zeros(len(words), np.int64) for name in WORD_FIELDS}
        for part, own in self._groups((words % np.uint64(self.word_parts)).astype(np.int64)):
            if f"words-{part}" in self.arrays:
                at, there = _find(_mapped(self.folder, f"words-{part}"), words[own])
                found = _mapped(self.folder, f"fields-{part}")[at[there]]
                for name, column in out.items():
                    column[own[there]] = found[name]
        return out

    def pair_counts(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        out, pair = np.zeros(len(words), np.int64), _pair_hash(before, words)
        for part, own in self._groups(_pair_part(before, words, self.parts)):
            if f"once-{part}" in self.arrays:
                out[own] = _find(_mapped(self.folder, f"once-{part}"), pair[own])[1]
                at, there = _find(_mapped(self.folder, f"pairs-{part}"), pair[own])
                out[own[there]] = _mapped(self.folder, f"counts-{part}")[at[there]]
        return out

    @staticmethod
    def _groups(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(part, kind="stable")
        cut = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        return ((int(part[order[a]]), order[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True))

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, known tokens and log10 probabilities of whole texts."""
        before, token, edges = text_pairs(texts)
        distinct, place = np.unique(np.concatenate([token, before]), return_inverse=True)
        fields = self.word_fields(distinct)
        word, context = place[: len(token)], place[len(token) :]
        preceding = fields["preceding"][word]
        alone = np.maximum(preceding - self.word_discounts[np.minimum(preceding, 3)], 0)
        alone = (alone + self.word_spare / (self.vocabulary + 1)) / max(self.pairs, 1)
        alone = alone if self.pairs else np.full(len(token), 1 / (self.vocabulary + 1))
        count, total = self.pair_counts(before, token), fields["context"][context]
        _, one, two, three = self.pair_discounts
        spare = one * fields["once"] + two * fields["twice"]
        spare = (spare + three * (fields["following"] - fields["once"] - fields["twice"]))[context]
        own = np.maximum(count - self.pair_discounts[np.minimum(count, 3)], 0)
        chance = np.where(total > 0, (own + spare * alone) / np.maximum(total, 1), alone)
        seen = fields["count"][word]
        base = np.log10((seen + 1) / (self.tokens + self.vocabulary + 1))
        sums = {"n_known": seen > 0, "base_score": base, "score": np.log10(chance)}
        kinds = {"n_known": np.int64}
        return {"n_tokens": np.diff(edges)} | {
            k: np.add.reduceat(v, edges[:-1], dtype=kinds.get(k, np.float64)) for k, v in sums.items()
        }


def fit_ngram_model(corpus: DataFrame, text: str = "text") -> NgramModel:
    """Count all word pairs of ``corpus`` and write the model to the shared folder.

    The pairs have two parts for each of ``spark.sql.shuffle.partitions`` and the
    words one, so that setting has to follow the size of the corpus, as for any aggregation. Only totals, one row
    per part, reach the driver. An empty corpus gives a uniform model.
    """
    spark = corpus.sparkSession
    folder, word_parts = work_path(spark, "ngram-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * word_parts
    columns = ", ".join(f"c{i} binary" for i in range(len(WORD_FIELDS) + 1))
    pairs = corpus.select(corpus[text].alias("text")).mapInArrow(
        lambda rows: _count_pairs(rows, parts), "part bigint, c0 binary, c1 binary, c2 binary"
    )
    words = pairs.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda rows: _store_pairs(rows, folder, word_parts), f"part bigint, {columns}"
    )
    reports = words.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda rows: _store_words(rows, folder), "sums array<bigint>"
    )
    sums = np.sum([r.sums for r in reports.collect()] or [[0] * (len(WORD_FIELDS) + 6)], axis=0)
    total = dict(zip((*WORD_FIELDS, "vocabulary"), sums.tolist(), strict=False))
    preceding = sums[len(WORD_FIELDS) + 1 :]
    word_discounts = discounts(preceding[:4])
    return NgramModel(
        folder, parts, word_parts, frozenset(saved_arrays(folder)), total["count"], total["vocabulary"], total["preceding"],
        discounts([total[k] for k in ("once", "twice", "thrice", "fourth")]), word_discounts,
        float(word_discounts[[1, 2, 3, 3, 3]] @ preceding),
    )


def score_documents(documents: DataFrame, model: NgramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model.

    Columns: ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (add-one unigrams), ``score`` and ``perplexity``. Null and
    empty texts are scored as the end token alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(1), SHARD_BYTES):
                found = model.score(texts)
                found["perplexity"] = 10 ** np.minimum(-found["score"] / found["n_tokens"], 300)
                columns = {k: pa.array(v) for k, v in found.items()}
                yield pa.RecordBatch.from_pydict({"key": batch.column(0).slice(at, len(texts))} | columns)

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, {schema}").withColumnRenamed("key", key)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them.

    ``held_out`` marks the seventh, chosen by a checksum of the id, that the
    model has not seen.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    model = fit_ngram_model(documents.where(~held_out))
    scored = score_documents(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )
