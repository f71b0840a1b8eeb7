"""Vectorised word hashing over Arrow string columns.

The operators of this package compare texts as sequences of words. Inside a
task, a whole column of texts is cut into words and hashed with a handful of
numpy passes over the column's own byte buffer, so no Python object is made
per word. Hashes have 64 bits and do not depend on the batch, task or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes worked on at once; a longer text is still taken whole, in pieces.
BLOCK_BYTES = 1 << 20

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
ASCII_PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def take(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@dataclass
class Words:
    """The words of some consecutive texts, in order.

    ``hashes`` has one entry per word and ``first`` one per text plus one: text
    ``i`` has the words ``first[i]:first[i + 1]``. ``starts`` and ``ends`` are
    byte offsets into ``data``, and ``text_starts`` has each text's own offset.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about ``limit`` bytes, with their first index."""
    _, offsets = string_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, texts.slice(at, end - at)
        at = end


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, so that what is made of a slice stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def words_of(texts: pa.Array, separators: bytes = ASCII_SPACE, fold_case: bool = False) -> Words:
    """Cut texts into runs of bytes outside ``separators`` and hash each run.

    With ``fold_case``, A-Z hash as a-z. A null text has no words.
    """
    data, offsets = string_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    is_word = inside[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[filled] = is_word[filled]
    starts = np.flatnonzero(begins)
    stops = is_word.copy()
    stops[:-1] &= ~is_word[1:]
    last = filled[1:] - 1
    stops[last] = is_word[last]
    ends = np.flatnonzero(stops) + 1
    codes = _byte_codes(fold_case)
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a piece at a time, cut between words
        end = max(int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")), at + 1)
        low, high = starts[at], ends[end - 1]
        up, down = _BYTES.take(int(high - low))
        part = codes[data[low:high]]
        part *= up[: high - low]
        part[~is_word[low:high]] = 0
        own = starts[at:end] - low
        hashes[at:end] = np.add.reduceat(part, own) * down[own]
        at = end
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data, offsets[:-1])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of one text.

    Returns the index of each window's first word, ascending, and its hash.
    """
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _WORDS.take(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:n], dtype=np.uint64, out=total[1:])
    span = (total[size:] - total[:-size]) * down[: n - size + 1]
    left = words.first[1:].repeat(words.counts)[: n - size + 1] - np.arange(n - size + 1)
    at = np.flatnonzero(left >= size)
    return at, mix(span[at] + np.uint64(size))


def sequence_hash(words: Words) -> np.ndarray:
    """A hash of each text's whole word sequence."""
    n = len(words.hashes)
    up, down = _WORDS.take(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:n], dtype=np.uint64, out=total[1:])
    span = (total[words.first[1:]] - total[words.first[:-1]]) * down[words.first[:-1]]
    return mix(span + words.counts.astype(np.uint64))
