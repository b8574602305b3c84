"""Mergesort of text suffixes whose comparisons cost a logarithmic number of hash comparisons.

Two suffixes compare by their longest common extension, found by binary search
over prefix polynomial hashes, and then by the byte after it.  All pending
comparisons of a merge step run together in NumPy.  Extensions between sorted
neighbours are verified byte by byte; a hash collision re-sorts with new codes.
"""

from __future__ import annotations

import numpy as np

from corolla.llm.rolling import Prefixes


class Suffixes:
    """Suffixes of ``data`` from each position in ``at``, ``length`` bytes long; backwards if ``step`` is -1."""

    def __init__(self, data: np.ndarray, at: np.ndarray, length: np.ndarray, step: int, seed: int):
        self.data, self.at, self.length, self.step = data, at, length, step
        self.hashes = Prefixes(data, seed)

    def _hash(self, x: np.ndarray, n: np.ndarray) -> np.ndarray:
        a = self.at[x]
        return self.hashes.of(a, a + n) if self.step > 0 else self.hashes.of(a - n, a)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the longest common extension of each pair."""
        low = np.zeros(len(x), np.int64)
        high = np.minimum(self.length[x], self.length[y])
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            same = self._hash(x, middle) == self._hash(y, middle)
            low = np.where(open_ & same, middle, low)
            high = np.where(open_ & ~same, middle - 1, high)
        return low

    def _next(self, x: np.ndarray, n: np.ndarray) -> np.ndarray:
        place = self.at[x] + (n if self.step > 0 else -n - 1)
        inside = n < self.length[x]
        return np.where(inside, self.data[np.where(inside, place, 0)].astype(np.int64), -1)

    def compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Below, at or above zero as suffix x sorts before, with or after suffix y."""
        n = self.common(x, y)
        return self._next(x, n) - self._next(y, n)

    def verified(self, x: np.ndarray, y: np.ndarray, n: np.ndarray) -> bool:
        """Whether the first n bytes of each pair really are equal."""
        offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        if self.step < 0:
            offsets = -offsets - 1
        return bool((self.data[np.repeat(self.at[x], n) + offsets] == self.data[np.repeat(self.at[y], n) + offsets]).all())


def merge_sort(suffixes: Suffixes, group: np.ndarray) -> np.ndarray:
    """Stable order of the suffixes within each group; ``group`` is ascending."""
    n = len(group)
    order, place = np.arange(n), np.arange(n)
    first = np.searchsorted(group, group, "left")
    last = np.searchsorted(group, group, "right")
    widest = int((last - first).max()) if n else 0
    width = 1
    while width < widest:
        run = (place - first) // width
        low = np.minimum(first + (run ^ 1) * width, last)
        high = np.minimum(low + width, last)
        begin = low.copy()
        todo = np.flatnonzero(low < high)
        while len(todo):
            middle = (low[todo] + high[todo]) >> 1
            sign = suffixes.compare(order[middle], order[todo])
            before = np.where(run[todo] & 1, sign <= 0, sign < 0)
            low[todo] = np.where(before, middle + 1, low[todo])
            high[todo] = np.where(before, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        moved = np.empty_like(order)
        moved[first + (run & ~1) * width + (place - first) % width + low - begin] = order
        order = moved
        width *= 2
    return order


def sorted_with_common(
    data: np.ndarray, at: np.ndarray, length: np.ndarray, step: int, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The order within groups, and each sorted suffix's common extension with the one before it (-1: a new group)."""
    for seed in range(1, 100):
        suffixes = Suffixes(data, at, length, step, seed)
        order = merge_sort(suffixes, group)
        x, y = order[:-1], order[1:]
        common = suffixes.common(x, y)
        if suffixes.verified(x, y, common):
            same = group[1:] == group[:-1]
            return order, np.concatenate([[-1], np.where(same, common, -1)])[: len(order)]
    raise RuntimeError("prefix hashes collided under every base")
