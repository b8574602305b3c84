"""Interpolated Kneser-Ney character models of several languages in sorted hash arrays.

A word is padded with boundaries, and each of its characters (and its end) is
predicted from the ``order - 1`` characters before it.  For every n-gram length
two arrays are kept, sorted by n-gram hash: the discounted probability of each seen
n-gram and the weight that each seen context leaves to the shorter n-gram, with
one column per language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from corolla.llm.rolling import mix

START, END = "\x02", "\x03"
_BASE = 0x9E3779B97F4A7C15


def _characters(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all padded words end to end, and where each word's first predicted character is."""
    pad = START * (order - 1)
    text = "".join(pad + w + END for w in words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + order
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), np.cumsum(lengths) - lengths + order - 1


def _hashes(characters: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each character (0 where it would not fit)."""
    code, found, total = mix(characters + np.uint64(1)), [], np.zeros(len(characters), np.uint64)
    for n in range(order):
        total = total.copy()
        total[n:] += code[: len(code) - n] * np.uint64(pow(_BASE, n, 2**64))
        found.append(total)
    return found


@dataclass
class CharacterModels:
    languages: list[str]
    order: int
    #: per n-gram length: n-gram hashes, their discounted probabilities, context hashes, their left-over weights
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    alphabet: int

    def cost(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-likelihood of each word (rows) under each language (columns), and its predicted characters."""
        characters, first = _characters(words, self.order)
        hashes = _hashes(characters, self.order)
        predicted = np.ones(len(characters), bool)
        for back in range(1, self.order):
            predicted[first - back] = False
        predicted = np.flatnonzero(predicted)
        chance = np.full((len(predicted), len(self.languages)), 1.0 / (self.alphabet + 1))
        for n, (grams, seen, contexts, left) in enumerate(self.tables):
            context = hashes[n - 1][predicted - 1] if n else np.zeros(len(predicted), np.uint64)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            chance *= np.where((contexts[at] == context)[:, None], left[at], 1.0)
            gram = hashes[n][predicted]
            at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            chance += np.where((grams[at] == gram)[:, None], seen[at], 0.0)
        counts = np.array([len(w) + 1 for w in words], np.int64)
        return -np.add.reduceat(np.log(chance), np.cumsum(counts) - counts, axis=0), counts


def fit(counts: pd.DataFrame, order: int) -> CharacterModels:
    """Models from (lang, gram, n) counts of the longest n-grams, each gram ``order`` characters long."""
    languages = sorted(counts["lang"].unique())
    alphabet = counts["gram"].str[-1].nunique()
    level, tables = counts.groupby(["lang", "gram"], as_index=False)["n"].sum(), []
    for n in range(order, 0, -1):
        once, twice = (level["n"] == 1).groupby(level["lang"]).sum(), (level["n"] == 2).groupby(level["lang"]).sum()
        discount = level["lang"].map(((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.9))
        context = level["gram"].str[:-1]
        by = level.assign(context=context).groupby(["lang", "context"])["n"]
        total = by.transform("sum")
        seen = level.assign(value=(level["n"] - discount) / total)
        left = level.assign(gram=context, value=discount * by.transform("size") / total).drop_duplicates(["lang", "gram"])
        tables.append((*_table(seen, languages, 0.0), *_table(left, languages, 1.0)))
        # a shorter n-gram counts once for each character seen before it
        level = level.assign(gram=level["gram"].str[1:]).groupby(["lang", "gram"], as_index=False).size()
        level = level.rename(columns={"size": "n"})
    return CharacterModels(languages, order, tables[::-1], alphabet)


def _table(values: pd.DataFrame, languages: list[str], missing: float) -> tuple[np.ndarray, np.ndarray]:
    wide = values.pivot(index="gram", columns="lang", values="value").reindex(columns=languages).fillna(missing)
    length = len(wide.index[0])
    hashes = np.zeros(len(wide), np.uint64)
    if length:
        characters = np.frombuffer("".join(wide.index).encode("utf-32-le"), np.uint32).astype(np.uint64)
        hashes = _hashes(characters, length)[-1][length - 1 :: length]
    order = np.argsort(hashes)
    return hashes[order], wide.to_numpy()[order]
