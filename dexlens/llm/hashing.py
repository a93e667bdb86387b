"""Vectorised 64-bit hashes of many substrings of one array.

A prefix-sum polynomial hash: after one pass over the array, the hash of any slice costs a few
integer operations, so millions of words or windows are hashed without a Python loop.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread integers over all 64 bits (the finaliser of splitmix64)."""
    x = values.astype(np.uint64)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        both = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        _powers = both[0], both[1]
    return _powers


class SliceHasher:
    """Hashes of slices of ``values`` (bytes, code points, or hashes of words)."""

    def __init__(self, values: np.ndarray):
        spread = _BYTE_VALUES[values] if values.dtype == np.uint8 else mix(values)
        powers, self._inverse = _powers_to(len(values) + 1)
        spread = spread * powers[: len(values)]
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(spread, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal slices get equal hashes; the length takes part."""
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(raw ^ (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all slices one after another: start, start + 1, ... for each."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
