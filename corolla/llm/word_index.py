"""Full-text index of a delimited vocabulary, searched for words with up to one error.

The words lie end to end, each followed by a delimiter, and their suffixes are
ranked.  All suffixes that begin with the same string have neighbouring ranks, so a
partly read word is an interval of ranks; reading one more character to its left maps
the interval through the characters that precede the suffixes.  Every pending interval
moves in one NumPy step.
"""

from __future__ import annotations

import numpy as np


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, a zero after each, and the place of each word's zero."""
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return text, np.cumsum(lengths + 1) - 1


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The suffixes of a cyclic text in order; ``symbols`` is not a repetition of a shorter text."""
    n, width = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
        order = np.argsort(key, kind="stable")
        step = np.concatenate([[0], np.diff(key[order]) != 0]).cumsum()
        if step[-1] == n - 1 or width >= n:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = step
        width *= 2


class WordIndex:
    """An index of distinct, non-empty words without zero characters."""

    def __init__(self, words: list[str]):
        text, ends = code_points(words)
        self.alphabet, symbols = np.unique(text, return_inverse=True)  # the delimiter is symbol 0
        order = suffix_ranks(symbols)
        before = symbols[order - 1].astype(np.int64)  # what precedes each ranked suffix
        self.n_words, self.rows = len(words), len(text) + 1
        by_symbol = np.argsort(before, kind="stable")
        self.entries = before[by_symbol] * self.rows + by_symbol
        self.before = before
        self.place = np.empty(len(text), np.int64)  # rank of the suffix one character longer
        self.place[by_symbol] = np.arange(len(text))
        same = np.concatenate([[False], before[by_symbol][1:] == before[by_symbol][:-1]])
        self.earlier = np.full(len(text), -1)  # the last rank before this one with the same symbol before it
        self.earlier[by_symbol[same]] = by_symbol[np.flatnonzero(same) - 1]
        # suffixes that begin with a delimiter rank first; each stands for the word after it
        self.word_of = (np.searchsorted(ends, order[: len(words)]) + 1) % max(len(words), 1)

    def encode(self, text: np.ndarray) -> np.ndarray:
        """Symbols of code points; those that no word holds become the symbol after the last."""
        at = np.searchsorted(self.alphabet, text)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == text
        return np.where(known, at, len(self.alphabet))

    def extend(self, symbol: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Where an interval's edge moves when ``symbol`` is read before it."""
        return np.searchsorted(self.entries, symbol * self.rows + edge)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every way to read one more character: (interval number, symbol, new low, new high)."""
        size, n_symbols = high - low, len(self.alphabet)
        few, many = np.flatnonzero(size <= n_symbols), np.flatnonzero(size > n_symbols)
        which = np.repeat(few, size[few])
        row = np.arange(len(which)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[which]
        first = (self.before[row] > 0) & (self.earlier[row] < low[which])
        which, row = which[first], row[first]
        wide = np.repeat(many, n_symbols - 1)
        symbol = np.concatenate([self.before[row], np.tile(np.arange(1, n_symbols), len(many))])
        new_low = np.concatenate([self.place[row], self.extend(symbol[len(row) :], low[wide])])
        which = np.concatenate([which, wide])
        new_high = self.extend(symbol, high[which])
        some = new_low < new_high
        return which[some], symbol[some], new_low[some], new_high[some]

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, indexed word) that differ by one inserted, deleted or replaced character.

        The last ``exact`` characters of a query are matched as they are; the error
        lies to their left.  Each pair comes once.
        """
        text, ends = code_points(words)
        symbols = self.encode(text)
        query = np.arange(len(words))
        left = np.diff(ends, prepend=-1) - 1  # characters not read yet
        starts = ends - left
        low, high, read = np.zeros(len(words), np.int64), np.full(len(words), self.n_words), 0
        found = []
        while len(query):
            ready = np.flatnonzero(read >= exact[query])
            q, r = query[ready], left[ready]
            # the next character is missing from the indexed word; of equal ones in a row, the last is
            at = starts[q] + r
            gone = (r > 0) & ((r < 2) | (symbols[at - 1] != symbols[np.maximum(at - 2, 0)]))
            which, symbol, new_low, new_high = self.branches(low[ready], high[ready])
            other = (r[which] == 0) | (symbol != symbols[at[which] - 1])
            which, new_low, new_high = which[other], new_low[other], new_high[other]
            replaced = r[which] > 0
            found.append(self._rest(
                symbols, starts,
                np.concatenate([q[gone], q[which], q[which[replaced]]]),
                np.concatenate([r[gone] - 1, r[which], r[which[replaced]] - 1]),
                np.concatenate([low[ready][gone], new_low, new_low[replaced]]),
                np.concatenate([high[ready][gone], new_high, new_high[replaced]])))
            query, left, low, high = self._read(symbols, starts, query, left, low, high)
            read += 1
        pairs = [np.concatenate(side) for side in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2
        return pairs[0], pairs[1]

    def _read(self, symbols, starts, query, left, low, high):
        """Read the next character of each query that has one, and keep the intervals that are not empty."""
        more = left > 0
        query, left, low, high = query[more], left[more], low[more], high[more]
        symbol = symbols[starts[query] + left - 1]
        low, high = self.extend(symbol, low), self.extend(symbol, high)
        some = low < high
        return query[some], left[some] - 1, low[some], high[some]

    def _rest(self, symbols, starts, query, left, low, high):
        """Match the rest of each query exactly; the words that remain."""
        whole = []
        while len(query):
            done = left == 0
            edges = self.extend(np.zeros(done.sum(), np.int64), low[done]), self.extend(np.zeros(done.sum(), np.int64), high[done])
            some = edges[0] < edges[1]  # distinct words: one at most
            whole.append((query[done][some], self.word_of[edges[0][some]]))
            query, left, low, high = self._read(symbols, starts, query, left, low, high)
        if not whole:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(side) for side in zip(*whole, strict=True))
