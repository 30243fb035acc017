"""Stretches of a byte string, compared by numbers that stand for their content."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A fixed random 64-bit number for every byte."""
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            table = np.full(max(n, 1 << 17), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


class Content:
    """Numbers for any stretch of one text: equal stretches have equal numbers wherever they lie."""

    def __init__(self, data: bytes):
        n = len(data)
        up, self.down = _power_tables(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_letters()[np.frombuffer(data, np.uint8)] * up[:n], out=self.sums[1:])

    def number(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.down[start]
        value ^= value >> np.uint64(32)
        return value * np.uint64(0xD6E8FEB86659FD93)


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each start, the position of the smallest of ``reach`` values, the last one on ties."""
    n = len(values) - reach + 1
    best = np.arange(len(values))
    low, span = values, 1
    while span < reach:
        step = min(span, reach - span)
        left, right = low[:-step], low[step:]
        later = right <= left
        best = np.where(later, best[step:], best[:-step])
        low = np.where(later, right, left)
        span += step
    return best[:n]
