"""Polynomial prefix hashes over bytes or over word hashes, in NumPy.

With ``P[i] = sum(code[j] * B**j for j < i)`` modulo 2**64 and an odd base B,
``(P[e] - P[s]) * B**-s`` depends only on the content of ``[s, e)``, so any two
substrings compare in constant time.  Each seed gives another base and another
random code per byte value.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of a 64-bit hash over all its bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=8)
def codes(seed: int) -> tuple[np.ndarray, int]:
    """A random 64-bit code per byte value, and an odd base."""
    rng = np.random.default_rng(seed)
    table = rng.integers(0, 2**64, 256, dtype=np.uint64)
    return table, int(rng.integers(0, 2**61, dtype=np.uint64)) * 8 + 5


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """B**i and B**-i for i up to n (at least)."""
    have = _POWERS.get(seed)
    if have is None or len(have[0]) <= n:
        base, size = codes(seed)[1], 1 << max(16, int(n).bit_length())
        both = []
        for b in (base, pow(base, -1, 2**64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p))
        have = _POWERS[seed] = (both[0], both[1])
    return have


class Prefixes:
    """Prefix hashes of one sequence of bytes (or of 64-bit codes)."""

    def __init__(self, values: np.ndarray, seed: int = 1):
        n = len(values)
        power, self.inverse = powers(seed, n)
        if values.dtype == np.uint8:
            values = codes(seed)[0][values]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Content hash of each [start, end)."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, length: int) -> np.ndarray:
        """Content hash of every run of ``length`` values, by its start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.zeros(0, np.uint64)
