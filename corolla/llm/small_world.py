"""Hierarchical navigable small-world graphs over a few ten thousand vectors, as flat neighbour arrays.

Vectors are numbered in random order, and each level of the graph holds a prefix of
them, sixteen times as many as the level above.  A search walks down the levels and
starts each from the nearest vector of the one before.  Vectors join a level in
groups: a group searches the graph built so far, compares itself with itself, and
links each vector to near ones that lie in different directions.
"""

from __future__ import annotations

import numpy as np

LINKS = 32  #: most neighbours of a vector in a level; it picks half of them itself
GROUP = 1024  #: vectors that walk or join together


class SmallWorld:
    """``levels`` holds each level's neighbour array, the whole bottom level first; -1 fills unused places."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None, width: int = 64):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.squares = np.einsum("nd,nd->n", self.vectors, self.vectors)
        self.levels = levels if levels is not None else []
        if levels is None:
            for size in level_sizes(len(vectors))[::-1]:
                above = self.levels[0] if self.levels else np.empty((0, LINKS), np.int32)
                links = np.full((size, LINKS), -1, np.int32)
                links[: len(above)] = above
                for start in _starts(len(above), size):
                    self._join(links, start, min(2 * start or GROUP // 4, start + GROUP, size), width)
                self.levels.insert(0, links)

    def nearest(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest vectors found for each query, nearest first (-1: none left)."""
        found = [self._walk(self.levels[0], part, self._entry(part, self.levels[1:]), width)[0]
                 for part in np.split(queries, range(GROUP, len(queries), GROUP))]
        return np.concatenate(found)

    def _entry(self, queries: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        entry = np.zeros(len(queries), np.int32)
        for links in levels[::-1]:
            entry = self._walk(links, queries, entry, 8)[0][:, 0]
        return entry

    def _distances(self, queries: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Squared distance of each query ``row`` to vector ``at``, less the query's own square."""
        return self.squares[at] - 2 * np.einsum("nd,nd->n", self.vectors[at], queries[row])

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one level: for all queries at once, look at the neighbours of the nearest vector left."""
        n, rows = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(links)), bool)
        near = np.full((n, width), -1, np.int32)
        distance = np.full((n, width), np.inf, np.float32)
        left = np.full((n, width), np.inf, np.float32)  # distances of vectors whose neighbours are still to be seen
        near[:, 0], seen[rows, entry] = entry, True
        distance[:, 0] = left[:, 0] = self._distances(queries, entry, rows)
        while len(rows):
            at = left[rows].argmin(1)
            more = np.isfinite(left[rows, at])
            rows, at = rows[more], at[more]
            left[rows, at] = np.inf
            around = links[near[rows, at]]
            i, j = np.nonzero((around >= 0) & ~seen[rows[:, None], around])
            seen[rows[i], around[i, j]] = True
            new = np.full(around.shape, np.inf, np.float32)
            new[i, j] = self._distances(queries, around[i, j], rows[i])
            distances = np.concatenate([distance[rows], new], 1)
            best = np.argpartition(distances, width - 1, 1)[:, :width]
            distance[rows] = np.take_along_axis(distances, best, 1)
            near[rows] = np.take_along_axis(np.concatenate([near[rows], around], 1), best, 1)
            left[rows] = np.take_along_axis(np.concatenate([left[rows], new], 1), best, 1)
        order = distance.argsort(1)
        distance = np.take_along_axis(distance, order, 1)
        return np.where(np.isfinite(distance), np.take_along_axis(near, order, 1), -1), distance

    def _join(self, links: np.ndarray, start: int, stop: int, width: int) -> None:
        """Link vectors ``start`` to ``stop`` with those before them and with each other."""
        new = np.arange(start, stop)
        mates = self.squares[new] - 2 * self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(mates, np.inf)
        nearest = np.argpartition(mates, min(width, len(new)) - 1, 1)[:, :width]
        found, distance = nearest + start, np.take_along_axis(mates, nearest, 1)
        if start:
            before = self._walk(links[:start], self.vectors[new], self._entry(self.vectors[new], self.levels), width)
            found, distance = np.concatenate([found, before[0]], 1), np.concatenate([distance, before[1]], 1)
        chosen = self._spread(new, found, distance + self.squares[new][:, None], LINKS // 2, width)
        links[new, : LINKS // 2] = chosen

        # link back; a vector with too many neighbours keeps near ones in different directions
        back = np.unique(np.stack([chosen.ravel(), np.repeat(new, LINKS // 2)], 1)[chosen.ravel() >= 0], axis=0)
        linked = np.unique(back[:, 0])
        own = np.stack([np.repeat(linked, LINKS), links[linked].ravel()], 1)
        pairs = np.unique(np.concatenate([back, own[own[:, 1] >= 0]]), axis=0)
        apart = self._distances(self.vectors, pairs[:, 1], pairs[:, 0]) + self.squares[pairs[:, 0]]
        order = np.lexsort([apart, pairs[:, 0]])
        place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
        table = np.full((len(linked), 2 * LINKS), -1), np.full((len(linked), 2 * LINKS), np.inf, np.float32)
        keep = place < 2 * LINKS
        cell = np.searchsorted(linked, pairs[keep, 0]), place[keep]
        table[0][cell], table[1][cell] = pairs[order[keep], 1], apart[order[keep]]
        for part in np.split(np.arange(len(linked)), range(GROUP, len(linked), GROUP)):
            links[linked[part]] = self._spread(linked[part], table[0][part], table[1][part], LINKS, 2 * LINKS)

    def _spread(self, of: np.ndarray, found: np.ndarray, distance: np.ndarray, most: int, among: int) -> np.ndarray:
        """Up to ``most`` neighbours: first those nearer to the vector than to any chosen before, then the nearest others."""
        order = distance.argsort(1)[:, :among]
        found, distance = np.take_along_axis(found, order, 1), np.take_along_axis(distance, order, 1)
        square, vectors = self.squares[found], self.vectors[found]
        between = square[:, :, None] + square[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        valid = np.isfinite(distance)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = (chosen & (between[:, i] < distance[:, i, None])).any(1)
            chosen[:, i] = valid[:, i] & ~hidden & (chosen.sum(1) < most)
        order = np.where(chosen, 0, np.where(valid, 1, 2)).argsort(1, kind="stable")[:, :most]
        kept = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(found, order, 1), -1)
        return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)


def level_sizes(n: int) -> list[int]:
    """Vectors in each level, the bottom first."""
    sizes = [n]
    while sizes[-1] > GROUP:
        sizes.append(-(-sizes[-1] // 16))
    return sizes


def _starts(start: int, size: int):
    while start < size:
        yield start
        start = min(2 * start or GROUP // 4, start + GROUP)
