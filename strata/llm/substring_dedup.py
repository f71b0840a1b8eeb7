"""Remove word passages that occur more than once in a corpus.

Every run of ``size`` words is a suffix of its document, cut at that depth.
Suffixes are split into groups by a short word sequence that they hold: the
one with the smallest hash. Equal suffixes therefore meet in one group, and
neighbouring ones mostly share a group, so they travel as one row. Inside a
group, suffixes that agree down to the full depth are repeats.

A task first compares the suffixes of its own shard and sends each distinct
one once. A passage that a third of all documents share thus reaches its group
once per shard, not once per document.

A sequence that very many different suffixes hold would make one huge group.
Such groups are counted first and split further by the suffix hash, so equal
suffixes still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import ASCII_SPACE, blocks, mix, repeated, windows, words_of
from strata.session import read_table

WINDOW_WORDS = 35
#: Words of the sequence that chooses the group.
PREFIX_WORDS = 8
#: Bytes of text that one task compares at once.
SHARD_BYTES = 8 << 20
#: Suffixes of one partition that are held at once, whole groups only.
GROUP_SUFFIXES = 2_000_000
#: Suffixes from which a group is split.
SPLIT_SUFFIXES = 500_000

_SENT = pa.schema([
    ("prefix", pa.int64()), ("id", pa.string()), ("version", pa.int64()), ("start", pa.int64()), ("marks", pa.binary()),
])
_FOUND = pa.schema([("id", pa.string()), ("version", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def _smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of ``values[i : i + reach]`` for every ``i`` with a full range."""
    best, width = values, 1
    while 2 * width <= reach:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    rest = reach - width
    return np.minimum(best[: len(best) - rest], best[rest:]) if rest else best


def _shard_suffixes(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Text, word position, group and hash of every suffix, and what the shard knows.

    ``again`` marks suffixes found again in the shard, ``first`` the first
    one of each kind.
    """
    words = words_of(texts, ASCII_SPACE)
    at, hashes = windows(words, size)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, hashes, hashes, none > 0, none > 0
    width = min(PREFIX_WORDS, size)
    grams = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    short_at, short = windows(words, width)
    grams[short_at] = short
    group = _smallest_ahead(grams, size - width + 1)[at]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, first = np.zeros(len(at), bool), np.ones(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first[order[1:][same]] = False
    row = words.rows()[at]
    return row, at - words.first[row], group, hashes, again, first


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Edges of the runs in which all keys stay equal."""
    change = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]])


def _large_groups(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups with more than ``SPLIT_SUFFIXES`` suffixes, ascending, and their numbers of parts.

    Counts of up to ``size`` in a shard, about one run, are left out: they are
    nearly all groups, and add at most ``size`` suffixes per shard.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch.column(1), SHARD_BYTES):
                _, _, group, _, _, first = _shard_suffixes(texts, size)
                found, many = np.unique(group[first], return_counts=True)
                often = many > size
                yield pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(many[often])], ["prefix", "many"])

    counts = rows.mapInArrow(count, "prefix bigint, many bigint").groupBy("prefix").agg(F.sum("many").alias("many"))
    large = counts.where(F.col("many") > SPLIT_SUFFIXES).collect()
    groups = np.array([r.prefix for r in large], np.int64).view(np.uint64)
    parts = np.array([-(-r.many // SPLIT_SUFFIXES) for r in large], np.uint64)
    order = np.argsort(groups)
    return groups[order], parts[order]


def _split(group: np.ndarray, hashes: np.ndarray, large: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``group`` with every large group dealt into its parts by suffix hash."""
    groups, parts = large
    if not len(groups):
        return group
    at = np.minimum(np.searchsorted(groups, group), len(groups) - 1)
    return np.where(groups[at] == group, mix(group + hashes % parts[at]), group)


def _send(
    batches: Iterator[pa.RecordBatch], size: int, large: tuple[np.ndarray, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes for their groups, and spans the shard has settled itself.

    The marks of a run are its whole suffix hashes; a settled span has the null
    prefix and its number of suffixes as a mark.
    """
    for batch in batches:
        for at, texts in blocks(batch.column(1), SHARD_BYTES):
            row, place, group, hashes, again, first = _shard_suffixes(texts, size)
            group = _split(group, hashes, large)
            for chosen, prefix in ((again, None), (first, group)):
                own = np.flatnonzero(chosen)
                if not len(own):
                    continue
                keys = (row[own], place[own] - np.arange(len(own)), *(() if prefix is None else (prefix[own],)))
                edges = _runs(*keys)
                begin, many = own[edges[:-1]], np.diff(edges)
                if prefix is None:
                    data, ends = many.astype("<u8").tobytes(), np.arange(len(many) + 1) * 8
                    groups = pa.nulls(len(many), pa.int64())
                else:
                    data, ends = hashes[own].astype("<u8").tobytes(), edges * 8
                    groups = pa.array(prefix[begin].view(np.int64))
                blob = pa.Array.from_buffers(
                    pa.binary(), len(many), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data)]
                )
                source = pa.array(row[begin] + at)
                yield pa.record_batch(
                    [groups, batch.column(0).take(source), batch.column(2).take(source), pa.array(place[begin]), blob],
                    schema=_SENT,
                )


def _meet(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Word spans of suffixes that another row of their group has too.

    Rows come sorted by prefix. They are compared in lots of whole groups.
    """
    held: list[pa.RecordBatch] = []

    def settle(lot: pa.Table) -> pa.RecordBatch:
        lot = lot.combine_chunks()
        blobs = lot["marks"].chunk(0)
        ends = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset : blobs.offset + len(blobs) + 1]
        marks = np.frombuffer(blobs.buffers()[2], "<u8")[ends[0] // 8 : ends[-1] // 8]
        known = lot["prefix"].is_null().to_numpy()
        many = np.diff(ends) // 8
        start = lot["start"].to_numpy()
        row = np.repeat(np.arange(len(many)), many)
        place = np.arange(len(marks)) - np.repeat(np.cumsum(many) - many, many) + start[row]
        unsettled = np.flatnonzero(~known[row])
        twice = np.zeros(len(marks), bool)
        twice[unsettled] = repeated(marks[unsettled])
        own = np.flatnonzero(twice)
        edges = _runs(row[own], place[own] - np.arange(len(own))) if len(own) else np.zeros(1, np.int64)
        rows = np.concatenate([row[own[edges[:-1]]], np.flatnonzero(known)])
        starts = np.concatenate([place[own[edges[:-1]]], start[known]])
        counts = np.concatenate([np.diff(edges), marks[np.flatnonzero(known[row])]]).astype(np.int64)
        source = pa.array(rows)
        return pa.record_batch(
            [lot["id"].chunk(0).take(source), lot["version"].chunk(0).take(source),
             pa.array(starts), pa.array(starts + counts - 1 + size)], schema=_FOUND,
        )

    for batch in batches:
        held.append(batch)
        if sum(b.column(4).nbytes for b in held) > 8 * GROUP_SUFFIXES:
            lot = pa.Table.from_batches(held)
            prefix = lot["prefix"].fill_null(0).to_numpy()
            cut = int(np.flatnonzero(prefix != prefix[-1])[-1]) + 1 if (prefix != prefix[-1]).any() else 0
            if cut:
                yield settle(lot.slice(0, cut))
                held = lot.slice(cut).to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """Where documents repeat ``size`` or more words found elsewhere.

    Columns: ``id`` (``key`` as text), ``version`` (a hash of the text) and
    ``spans``, a list of word ranges [``start``, ``stop``). "Elsewhere" may be
    another place of the same document. Documents without a repeat have no row.
    The texts are read once at the call, to find the groups that need a split.
    """
    rows = documents.select(
        F.coalesce(documents[key].cast("string"), F.lit("")).alias("id"), documents[text].alias("text"),
        F.xxhash64(documents[text]).alias("version"),
    ).select("id", "text", "version").where(F.col("text").isNotNull())
    large = _large_groups(rows, size)
    sent = rows.mapInArrow(
        lambda batches: _send(batches, size, large), "prefix bigint, id string, version bigint, start bigint, marks binary"
    )
    spread = F.coalesce("prefix", F.xxhash64("id", "start"))
    met = sent.repartition(spread).sortWithinPartitions("prefix").mapInArrow(
        lambda batches: _meet(batches, size), "id string, version bigint, start bigint, stop bigint"
    )
    return met.groupBy("id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def mark_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """``key``, ``text`` and ``spans`` of repeated words for every document (null: none)."""
    found = repeated_passages(documents, key, text, size)
    rows = documents.select(documents[key].alias(key), documents[text].alias(text))
    same = (F.coalesce(rows[key].cast("string"), F.lit("")) == found["id"]) & (F.xxhash64(rows[text]) == found["version"])
    return rows.join(found, same, "left").select(key, text, "spans")


def keep_unique_words(text: str | None, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Words of a text, how many of them the spans cover, and the others joined by spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not spans:
        return len(words), 0, b" ".join(words)
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        kept += words[at : span["start"]]
        at = max(at, span["stop"])
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """``key``, ``text`` without repeated passages, ``n_words`` and ``n_removed``.

    All occurrences go, the first included. Words are runs outside ASCII white
    space; the kept ones are joined by single spaces. Null and empty texts give
    an empty text, and every row stays.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                pairs = zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)
                total, removed, kept = zip(*(keep_unique_words(*pair) for pair in pairs), strict=True)
                columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total), pa.array(removed)]
                yield pa.record_batch([part.column(0), *columns], ["key", "text", "n_words", "n_removed"])

    marked = mark_passages(documents, key, text, size)
    kind = marked.schema[key].dataType.simpleString()
    cleaned = marked.mapInArrow(cut, f"key {kind}, text string, n_words bigint, n_removed bigint")
    return cleaned.toDF(key, text, "n_words", "n_removed")


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
