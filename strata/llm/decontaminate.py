"""Find and remove passages of evaluation benchmarks in a training corpus.

Every benchmark item is cut into phrases of consecutive words. Each task
indexes its share of the corpus, a shard of a few megabytes at a time, in an
FM-index and searches all phrases in it. The corpus itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex
from strata.llm.words import ASCII_PUNCTUATION, Words, blocks, windows, words_of
from strata.session import read_table

PHRASE_WORDS = 10
#: Bytes of text that one index covers.
SHARD_BYTES = 2 << 20
#: Characters of benchmark text searched in one pass; more text takes more passes.
PASS_CHARS = 16_000_000


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers (from 1), right-aligned."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place + 1
    table: np.ndarray
    lengths: np.ndarray
    phrase: np.ndarray  # with item: which items have which phrase, by phrase
    item: np.ndarray
    names: list[str] = field(default_factory=list)


def make_phrases(items: list[tuple[object, str | None]], size: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``size`` words of the items; a shorter item is one phrase."""
    words = words_of(pa.array([text for _, text in items], pa.string()), ASCII_PUNCTUATION, fold_case=True)
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    at, _ = windows(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    table = np.zeros((len(at) + len(short), size), np.int64)
    for step in range(size):
        table[: len(at), step] = numbers[at + step]
    for row, i in enumerate(short, len(at)):
        table[row, size - words.counts[i] :] = numbers[words.first[i] : words.first[i + 1]]
    table, phrase = np.unique(table, axis=0, return_inverse=True)
    owner = np.concatenate([words.rows()[at], short])
    order = np.argsort(phrase.ravel(), kind="stable")
    return Phrases(
        vocabulary, table, (table > 0).sum(axis=1), phrase.ravel()[order], owner[order], [str(name) for name, _ in items]
    )


def search_shard(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie inside a phrase, and the distinct (text, item) pairs found.

    Words that no phrase has split the shard into runs; runs shorter than the
    shortest phrase cannot hold one, so they are left out of the index.
    """
    hit, none = np.zeros(len(words.hashes), bool), np.zeros((0, 2), np.int64)
    if not len(phrases.table) or not len(words.hashes):
        return hit, none
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == words.hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    heads = words.first[:-1][words.counts > 0]
    begins[heads] = known[heads]
    run = np.cumsum(begins) - 1
    members = np.flatnonzero(known)
    lengths = np.bincount(run[members])
    members = members[lengths[run[members]] >= phrases.lengths.min()]
    if not len(members):
        return hit, none
    turn = np.flatnonzero(np.diff(run[members])) + 1
    symbols = np.append(np.insert(place[members] + 1, turn, 0), 0)
    origin = np.append(np.insert(members, turn, -1), -1)
    index = FMIndex(symbols, len(phrases.vocabulary))
    low, high = index.count(phrases.table, phrases.lengths)
    found = np.repeat(np.arange(len(low)), np.maximum(high - low, 0))
    if not len(found):
        return hit, none
    first = np.cumsum(np.maximum(high - low, 0)) - np.maximum(high - low, 0)
    starts = origin[index.locate(low[found] + np.arange(len(found)) - first[found])]
    edges = np.zeros(len(hit) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + phrases.lengths[found], -1)
    hit = np.cumsum(edges[:-1]) > 0
    text = np.searchsorted(words.first, starts, side="right") - 1
    pairs = np.unique(np.stack([text, found], 1), axis=0)
    left = np.searchsorted(phrases.phrase, pairs[:, 1], side="left")
    many = np.searchsorted(phrases.phrase, pairs[:, 1], side="right") - left
    owner = np.repeat(left - np.cumsum(many) + many, many) + np.arange(many.sum())
    return hit, np.unique(np.stack([np.repeat(pairs[:, 0], many), phrases.item[owner]], 1), axis=0)


def _spans(words: Words, hit: np.ndarray, texts: pa.Array) -> tuple[list[list[int]], np.ndarray]:
    """Merged hit runs per text as start and end code points, and hit words per text."""
    begins, ends = hit.copy(), hit.copy()
    heads = words.first[:-1][words.counts > 0]
    begins[1:] &= ~hit[:-1]
    begins[heads] = hit[heads]
    ends[:-1] &= ~hit[1:]
    ends[heads[1:] - 1] = hit[heads[1:] - 1]
    characters = np.append(0, np.cumsum(words.data & 0xC0 != 0x80))
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    row = np.searchsorted(words.first, first, side="right") - 1
    base = characters[words.text_starts[row]]
    bounds = np.stack([characters[words.starts[first]] - base, characters[words.ends[last]] - base], 1)
    cut = np.searchsorted(row, np.arange(len(texts) + 1))
    total = np.append(0, np.cumsum(hit))
    return [bounds[a:b].ravel().tolist() for a, b in zip(cut, cut[1:])], np.diff(total[words.first])


def _phrase_passes(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[Phrases]:
    """Phrases of the benchmark, in parts that the driver and a task can hold."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    passes = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    part = F.pmod(F.xxhash64("text"), F.lit(max(passes, 1)))
    for number in range(passes):
        yield make_phrases([tuple(r) for r in rows.where(part == number).collect()], size)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", size: int = PHRASE_WORDS,
) -> DataFrame:
    """Benchmark passages in every row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A-Z. Columns: ``key``; ``row`` with all columns of
    the document; ``n_words``; ``spans``, the merged passages as code points
    [start, end, start, end, ...]; ``n_hit``, the words in them; ``items``, the
    ids of the items found, as text. Null and empty texts have no passage.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
        F.array().cast("array<bigint>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema, place = rows.schema, documents.columns.index(text)
    for phrases in _phrase_passes(benchmark, item, item_text, size):
        shared = documents.sparkSession.sparkContext.broadcast(phrases)
        rows = rows.mapInArrow(lambda batches, shared=shared: _search(batches, place, shared.value), schema)
    return rows.select(F.col(f"row.`{key}`").alias(key), "row", "n_words", "n_hit", "spans", "items")


def _search(batches: Iterator[pa.RecordBatch], place: int, phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in blocks(batch.column("row").flatten()[place], SHARD_BYTES):
            part = batch.slice(at, len(texts))
            words = words_of(texts, ASCII_PUNCTUATION, fold_case=True)
            hit, found = search_shard(words, phrases)
            earlier = part.column("spans").to_pylist()
            for i in (i for i, old in enumerate(earlier) if old):  # from passes before this one
                own = slice(words.first[i], words.first[i + 1])
                inside = np.append(0, np.cumsum(words.data & 0xC0 != 0x80))
                start = inside[words.starts[own]] - inside[words.text_starts[i]]
                hit[own] |= np.searchsorted(earlier[i], start, side="right") % 2 == 1
            spans, hits = _spans(words, hit, texts)
            items = [set(old) for old in part.column("items").to_pylist()]
            for row, one in found:
                items[row].add(phrases.names[one])
            columns = {
                "n_words": words.counts.astype(np.int64), "n_hit": hits.astype(np.int64),
                "spans": pa.array(spans, pa.list_(pa.int64())),
                "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            }
            names = part.schema.names
            yield pa.record_batch([pa.array(columns[n]) if n in columns else part.column(n) for n in names], names)


def remove_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", **names: str) -> DataFrame:
    """``documents`` with every benchmark passage cut out of ``text``; all rows stay."""
    found = find_passages(documents, benchmark, key=documents.columns[0], text=text, **names)
    cut = F.expr("""
        concat_ws('', transform(sequence(0, cast(size(spans) / 2 as int)), i -> substring(text,
            cast(if(i = 0, 0, spans[2 * i - 1]) as int) + 1,
            cast(if(2 * i < size(spans), spans[2 * i], length(text)) - if(i = 0, 0, spans[2 * i - 1]) as int))))
    """)
    rows = found.select("row", "spans", F.col(f"row.`{text}`").alias("text"))
    rows = rows.select("row", F.when(F.size("spans") == 0, F.col("text")).otherwise(cut).alias("text"))
    return rows.select(
        *[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in documents.columns]
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and the items found."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
