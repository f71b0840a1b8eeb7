"""Pack tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut into pieces. Where a piece goes
depends on its length alone, so the packing is planned on the histogram of
lengths, which has at most one entry per length however large the corpus is.
The plan fills the gap beside each long piece exactly with one, two or three
shorter pieces while they last, and places the rest by best fit. All pieces of
one length are then dealt to the planned places by their running number.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage, read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Memory for words whose ids a task keeps at hand, and about what an entry takes besides its letters.
CACHE_BYTES = 96 << 20
ENTRY_BYTES = 200


# --------------------------------------------------------------------------- tokens


#: White space beside a space, or a space at either end: tokens may reach across it.
_JOINED = re.compile(r" (?:(?=\s|\Z)|(?<=\s ))")
_BREAK = "\n"
#: Latin letters, perhaps with one mark after them: such a word is one unit of the tokenizer, the mark another.
_SIMPLE = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([,.]?)")


def _byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes bytes: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordCache(dict):
    """Token ids (little-endian uint32 bytes) of words that follow a space.

    A byte-level tokenizer never merges across a single space between visible
    characters, so a text can be cut there and its frequent words be encoded
    once. The first words met fill the cache; frequent ones are among them.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.model._resize_cache(0)  # words come here once; looking for them again takes longer than encoding them
        self.marks = dict(zip(["", ",", "."], [b"", *self._encode([",", "."])], strict=True))
        self.room = CACHE_BYTES
        self.passing: dict[str, bytes] = {}  # words of the texts at hand that found no room
        (self.line_break,) = self.tokenizer.encode(_BREAK, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        return self.passing[word]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of single words: simple ones straight from the model, others many at a time with line breaks between."""
        found, plain = {}, []
        for word in words:
            simple = _SIMPLE.fullmatch(word)
            if simple:
                letters, mark = simple.groups()
                known = self.get(letters) or found.get(letters)
                if not known:
                    unit = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
                    ids = [token.id for token in self.model.tokenize(self.letters[0x20] + unit)]
                    known = struct.pack(f"<{len(ids)}I", *ids)
                found[word] = known + self.marks[mark]
            elif len(word.split()) == 1:
                plain.append(word)
        for at in range(0, len(plain), 200):
            some = plain[at : at + 200]
            line = self.tokenizer.encode_batch_fast([_BREAK.join(" " + w for w in some)], add_special_tokens=False)
            ids = np.array(line[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self.line_break)
            if len(cuts) == len(some) - 1:
                data, edges = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
                found |= {w: data[4 * a + 4 : 4 * b] for w, a, b in zip(some, edges, edges[1:], strict=False)}
        others = [w for w in words if w not in found]
        return found | dict(zip(others, self._encode([" " + w for w in others]), strict=True))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts."""
        parts = [None if text[:1] == " " or _JOINED.search(text) else text.split(" ") for text in texts]
        words = set().union(*(own[1:] for own in parts if own))
        new = self._encode_words([w for w in words if w not in self])
        size = len(new) * ENTRY_BYTES + sum(map(len, new)) + sum(map(len, new.values()))
        if size <= self.room:
            self.update(new)
            self.room -= size
        self.passing = new
        heads = iter(self._encode([own[0] if own else text for own, text in zip(parts, texts, strict=True)]))
        return [next(heads) + b"".join(map(self.__getitem__, own[1:] if own else ())) for own in parts]


@cache
def word_cache(tokenizer_file: str) -> WordCache:
    """One cache for all tasks of a worker process."""
    return WordCache(tokenizer_file)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pieces of at most ``size`` tokens: each document's ids, then the end token.

    Columns: ``key``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, and where the piece was made: ``chunk``
    (the task) and ``place`` (how many pieces of its length the task had made).
    A null text has the end token only. Of a longer document, the first piece
    takes what does not fill a whole sequence.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk = word_cache(tokenizer_file), TaskContext.get().partitionId()
        made = np.zeros(size + 1, np.int64)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows: list[tuple] = []
                for i, ids in enumerate(known.ids([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = (total - start - 1) % size + 1
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((i, piece, start, length, crc, made[length]))
                        made[length] += 1
                        start, piece = start + length, piece + 1
                if rows:
                    i, *columns = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                    columns[0] = columns[0].astype(np.int32)
                    columns = [part.column(0).take(pa.array(i)), *map(pa.array, columns), pa.array(np.full(len(i), chunk))]
                    yield pa.record_batch(columns, ["key", "piece", "start", "length", "crc", "place", "chunk"])

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start bigint, length bigint, crc bigint, place bigint, chunk bigint"
    return rows.mapInArrow(tokenize, schema).toDF(key, "piece", "start", "length", "ids_crc32", "place", "chunk")


# --------------------------------------------------------------------------- plan


def _exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, largest first."""
    if left[gap]:
        return (gap,)
    have = np.flatnonzero(left[:gap])[::-1]
    rest = gap - have
    pairs = have[(left[rest] > (rest == have)) & (rest <= have)]
    if len(pairs):
        return int(pairs[0]), int(gap - pairs[0])
    for a in have[3 * have >= gap]:
        own = have[have <= a]
        rest = gap - a - own
        fits = (rest > 0) & (rest <= own)
        need = 1 + (own == a).astype(int)
        last = np.where(fits, rest, 0)
        ok = fits & (left[own] >= need) & (left[last] >= 1 + (last == own) + (last == a))
        if ok.any():
            b = int(own[np.argmax(ok)])
            return int(a), b, int(gap - a - b)
    return None


def plan_packing(histogram: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Sequence patterns (how often, lengths in order) that hold every piece once.

    For each length, largest first, single, pair and triple sums of the
    available shorter lengths are searched for one that fills the gap exactly;
    that combination is used as often as all its parts last. Pieces without one
    are placed by best fit: the largest remaining piece that the gap holds.
    Every pattern uses up one length at least, so there are at most ``2 * size``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] += count
    patterns: list[tuple[int, list[int]]] = []
    rest = np.zeros_like(left)

    def use(pattern: list[int], stock: np.ndarray) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        often = int((stock[lengths] // times).min())
        stock[lengths] -= often * times
        patterns.append((often, pattern))

    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = () if length == size else _exact_fill(size - length, left)
            left[length] += 1
            if fill is None:
                rest[length], left[length] = left[length], 0
            else:
                use([length, *fill], left)
    while rest.any():
        stock, pattern, gap = rest.copy(), [], size
        while (fits := np.flatnonzero(stock[: gap + 1])).size:
            length = int(fits[-1])
            take = min(int(stock[length]), gap // length)
            pattern += [length] * take
            stock[length] -= take
            gap -= take * length
        use(pattern, rest)
    return patterns


class Places:
    """Looks up the sequence and offset of the n-th piece of a length."""

    def __init__(self, patterns: list[tuple[int, list[int]]]):
        entries: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: dict[int, int] = {}
        first = 0
        for often, pattern in patterns:
            offset = 0
            for length in dict.fromkeys(pattern):
                times = pattern.count(length)
                entries.setdefault(length, []).append((taken.get(length, 0), times, first, offset))
                taken[length] = taken.get(length, 0) + often * times
                offset += times * length
            first += often
        self.entries = {k: np.array(v, np.int64).T for k, v in entries.items()}

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros_like(lengths), np.zeros_like(lengths)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            starts, times, first, base = self.entries[int(length)]
            at = np.searchsorted(starts, numbers[own], side="right") - 1
            turn = numbers[own] - starts[at]
            sequence[own] = first[at] + turn // times[at]
            offset[own] = base[at] + turn % times[at] * length
        return sequence, offset


def pack_sequences(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Columns: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. Sequences are gapless from offset 0 and hold
    at most ``size`` tokens. The pieces are tokenized and written once; only
    counts per task and length are shuffled after that.
    """
    pieces = cut_lineage(token_pieces(documents, tokenizer_file, key, text, size))
    counts = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan_packing(histogram, size)))
    names = [key, "piece", "start", "length", "ids_crc32"]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.record_batch([*(batch.column(n) for n in names), *map(pa.array, found)], [*names, "sequence_id", "offset"])

    numbered = pieces.join(counts, ["length", "chunk"]).select(*names, (F.col("before") + F.col("place")).alias("number"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name in names)
    return numbered.mapInArrow(put, kinds + ", sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_sequences(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
