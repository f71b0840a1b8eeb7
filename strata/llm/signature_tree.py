"""Find linked sets in a group with a tree of bitmap signatures."""

from __future__ import annotations

import numpy as np

LEAF_SETS = 32
#: Bits of a node's bitmap; any number is right, more prune better.
BITMAP_BITS = 8192


class SignatureTree:
    """Sets in order of size, with a binary tree of nodes above runs of them.

    A node knows the sizes of its sets, the OR of their token bitmaps, and the
    most tokens that one of them has beyond its number of bits. Two nodes can
    only hold a linked pair if the common bits plus that excess reach the
    overlap that the threshold asks for.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.group = np.arange(len(sets))
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int]] = {}

    def _node(self, low: int, high: int) -> tuple[np.ndarray, int]:
        if (low, high) not in self.nodes:
            if high - low <= LEAF_SETS:
                bits = np.zeros((high - low, BITMAP_BITS), bool)
                for i in range(low, high):
                    bits[i - low, (self.sets[i] % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
                node = np.packbits(bits.any(axis=0)), int((self.sizes[low:high] - bits.sum(axis=1)).max())
            else:
                (a, spare_a), (b, spare_b) = (self._node(*half) for half in self._halves(low, high))
                node = a | b, max(spare_a, spare_b)
            self.nodes[low, high] = node
        return self.nodes[low, high]

    @staticmethod
    def _halves(low: int, high: int) -> tuple[tuple[int, int], tuple[int, int]]:
        leaves = -(-(high - low) // LEAF_SETS)
        middle = low + (leaves + 1) // 2 * LEAF_SETS
        return (low, middle), (middle, high)

    def _can_link(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether a set of ``x`` and a set of ``y`` (not smaller) can reach the threshold."""
        if 100 * self.sizes[x[1] - 1] < self.percent * self.sizes[y[0]]:
            return False
        if len(self.sets) <= LEAF_SETS:
            return True
        (a, spare_a), (b, spare_b) = self._node(*x), self._node(*y)
        overlap = int(np.bitwise_count(a & b).sum()) + min(spare_a, spare_b)
        return (100 + self.percent) * overlap >= self.percent * int(self.sizes[x[0]] + self.sizes[y[0]])

    def _leaf(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct tokens of a leaf and which set has which."""
        if low not in self.leaves:
            row = np.repeat(np.arange(high - low), self.sizes[low:high])
            tokens, place = np.unique(np.concatenate(self.sets[low:high]), return_inverse=True)
            has = np.zeros((high - low, len(tokens)), np.float32)
            has[row, place] = 1
            self.leaves[low] = tokens, has
        return self.leaves[low]

    def _join(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        (tokens_x, has_x), (tokens_y, has_y) = self._leaf(*x), self._leaf(*y)
        _, at_x, at_y = np.intersect1d(tokens_x, tokens_y, assume_unique=True, return_indices=True)
        common = np.rint(has_x[:, at_x] @ has_y[:, at_y].T).astype(np.int64)
        union = self.sizes[x[0] : x[1], None] + self.sizes[None, y[0] : y[1]] - common
        for i, j in zip(*np.nonzero((100 * common >= self.percent * union) & (common > 0)), strict=True):
            a, b = self.group[x[0] + i], self.group[y[0] + j]
            if a != b:
                self.group[self.group == max(a, b)] = min(a, b)

    def link(self) -> np.ndarray:
        """For each set, the number of a set that stands for all it is linked with.

        Both trees are walked down together. Node pairs that cannot reach the
        threshold are left out, and so are those already in one group.
        """
        open_ = [((0, len(self.sets)), (0, len(self.sets)))] if self.sets else []
        while open_:
            x, y = open_.pop()
            joined = np.concatenate([self.group[x[0] : x[1]], self.group[y[0] : y[1]]])
            if (joined == joined[0]).all() or not self._can_link(x, y):
                continue
            if max(x[1] - x[0], y[1] - y[0]) <= LEAF_SETS:
                self._join(x, y)
                continue
            parts = [self._halves(*n) if n[1] - n[0] > LEAF_SETS else (n,) for n in (x, y)]
            pairs = [(a, b) for a in parts[0] for b in parts[1] if a <= b]
            open_ += sorted(pairs, key=lambda p: p[0] == p[1])
        found = np.empty(len(self.sets), np.int64)
        found[self.order] = self.order[self.group]
        return found
