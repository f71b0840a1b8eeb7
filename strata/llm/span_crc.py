"""CRC-32 of many byte spans at once.

CRC-32 is linear: what a byte adds to the checksum depends only on its value
and its distance from the end of the span. Those contributions are looked up
in one table and XORed over each span, and a constant for the span's length
completes the checksum. Spans longer than the table are cut into blocks whose
sums are folded in pairs.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np

#: Distances that the table covers.
BLOCK = 64
#: Bytes looked up at once.
PIECE_BYTES = 1 << 20


@cache
def _contributions() -> np.ndarray:
    """What each byte value adds, by distance from the end: entry ``256 * distance + value``."""
    found = [
        zlib.crc32(bytes([value]) + bytes(distance)) ^ zlib.crc32(bytes(distance + 1))
        for distance in range(BLOCK) for value in range(256)
    ]
    return np.array(found, np.uint32)


@cache
def _length_constants() -> np.ndarray:
    return np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _follow(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The sums after the bytes that ``table`` stands for have followed, all zero."""
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


def _sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the contributions over spans of 1 to ``BLOCK`` bytes."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    distance = np.repeat(ends - 1, lengths) - at
    return np.bitwise_xor.reduceat(_contributions()[distance * 256 + data[at]], first)


def _long_crc(data: np.ndarray, start: int, end: int) -> int:
    cuts = np.arange(end, start, -BLOCK)[::-1]
    blocks = _sums(data, np.maximum(cuts - BLOCK, start), cuts)
    table = _contributions().reshape(BLOCK, 256)[BLOCK - 1 : BLOCK - 5 : -1]
    while len(blocks) > 1:
        if len(blocks) % 2:  # an empty block in front changes nothing
            blocks = np.append(np.zeros(1, np.uint32), blocks)
        blocks = _follow(blocks[::2], table) ^ blocks[1::2]
        table = np.stack([_follow(part, table) for part in table])
    return int(blocks[0]) ^ zlib.crc32(bytes(end - start))


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every span; spans have a byte at least and may overlap."""
    lengths = ends - starts
    found = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(lengths <= BLOCK)
    total = np.cumsum(lengths[short])
    for at in range(0, int(total[-1]) if len(short) else 0, PIECE_BYTES):
        some = short[np.searchsorted(total, at, side="right") : np.searchsorted(total, at + PIECE_BYTES, side="right")]
        if len(some):
            found[some] = _sums(data, starts[some], ends[some]) ^ _length_constants()[lengths[some]]
    for i in np.flatnonzero(lengths > BLOCK):
        found[i] = _long_crc(data, int(starts[i]), int(ends[i]))
    return found
