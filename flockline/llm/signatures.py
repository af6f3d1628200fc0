"""Similar sets of tokens by a tree of signatures."""

from __future__ import annotations

import numpy as np

#: Children of a node.
FAN = 16


def signature(tokens: np.ndarray) -> bytes:
    """The bitmap of a set of 64-bit tokens, with two to four times as many bits as tokens."""
    bits = 1 << max(8, int(2 * len(tokens) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(tokens % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def folded(signatures: list[bytes]) -> np.ndarray:
    """The bitmaps at the width of the narrowest, one row for each."""
    width = min(map(len, signatures))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8), axis=0) for x in signatures])


class SignatureTree:
    """Sets as leaves under nodes that hold the combined bitmap and the range of sizes below them.

    Two sets have no more tokens in common than bits, plus the tokens of either that share a
    bit with others. The same holds for nodes with the highest such surplus, so a pair of
    nodes is passed over when even the largest possible overlap is too small for any pair of
    sets below. Pairs that are in one component already need no comparison.
    """

    def __init__(self, signatures: list[bytes], sizes: list[int], percent: int, sets: list[np.ndarray] | None = None):
        """``sets`` are sorted arrays of tokens. Without them, sets that may be similar count as linked."""
        self.percent, self.all_sets = percent, sets
        self.order = sorted(range(len(sizes)), key=signatures.__getitem__)  # similar sets have similar bitmaps
        self.parent = list(range(len(sizes)))
        maps, size = folded([signatures[i] for i in self.order]), np.array(sizes, np.int64)[self.order]
        self.levels = [(maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, surplus = self.levels[-1]
            first = np.arange(0, len(maps), FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, first), np.minimum.reduceat(least, first), np.maximum.reduceat(most, first), np.maximum.reduceat(surplus, first)))
        self.whole: set[tuple[int, int]] = set()  # nodes that lie in one component

    def find(self, leaf: int) -> int:
        while self.parent[leaf] != leaf:
            self.parent[leaf] = leaf = self.parent[self.parent[leaf]]
        return leaf

    def children(self, level: int, node: int) -> range:
        return range(node * FAN, min((node + 1) * FAN, len(self.levels[level - 1][0])))

    def is_whole(self, level: int, node: int) -> bool:
        if level == 0 or (level, node) in self.whole:
            return True
        below = self.children(level, node)
        if all(self.is_whole(level - 1, x) for x in below) and len({self.find(x * FAN ** (level - 1)) for x in below}) == 1:
            self.whole.add((level, node))
            return True
        return False

    def possible(self, level: int, left: range, right: range) -> np.ndarray:
        """Which pairs of nodes may have similar sets below them."""
        a, b = ([x[part.start : part.stop] for x in self.levels[level]] for part in (left, right))
        overlap = np.bitwise_count(a[0][:, None] & b[0][None]).sum(2, dtype=np.int64) + np.minimum(a[3][:, None], b[3][None])
        overlap = np.minimum(overlap, np.minimum(a[2][:, None], b[2][None]))
        return (100 + self.percent) * overlap >= self.percent * (a[1][:, None] + b[1][None])

    def similar(self, a: int, b: int) -> bool:
        if self.all_sets is None:
            return True
        x, y = self.all_sets[self.order[a]], self.all_sets[self.order[b]]
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= self.percent * (len(x) + len(y) - both)

    def compare(self, level: int, left: range, right: range) -> None:
        """Finds the links between the sets below two runs of nodes."""
        for i, j in np.argwhere(self.possible(level, left, right)).tolist():
            a, b = left[i], right[j]
            if left == right and a >= b:
                continue
            if self.is_whole(level, a) and self.is_whole(level, b) and self.find(a * FAN**level) == self.find(b * FAN**level):
                continue
            if level:
                self.compare(level - 1, self.children(level, a), self.children(level, b))
            elif self.find(a) != self.find(b) and self.similar(a, b):
                self.parent[self.find(b)] = self.find(a)

    def components(self) -> np.ndarray:
        """For each set, the number of a set that stands for all that links reach from it."""
        for level in range(1, len(self.levels)):  # near sets first: what they link needs no further comparison
            for node in range(len(self.levels[level][0])):
                below = self.children(level, node)
                self.compare(level - 1, below, below)
        found = np.zeros(len(self.order), np.int64)
        for leaf, number in enumerate(self.order):
            found[number] = self.order[self.find(leaf)]
        return found
