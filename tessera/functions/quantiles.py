"""Quantile summaries of bounded size that merge in any order.

A summary holds levels of values; one of level i stands for 2**i values.  A
full level is sorted and every other value moves up.  That shifts a rank by at
most 2**i, once for ``LEVEL_SIZE`` values of the level, so the error is below
``levels / LEVEL_SIZE`` of all values: under 1 % for up to 10**15 values.
"""

from __future__ import annotations

import numpy as np

LEVEL_SIZE = 4096


def pack(levels: list[np.ndarray]) -> bytes:
    sizes = [len(levels), *map(len, levels)]
    return np.concatenate([np.array(sizes, dtype="<f8"), *levels]).tobytes()


def unpack(summary: bytes) -> list[np.ndarray]:
    numbers = np.frombuffer(summary, dtype="<f8")
    count = int(numbers[0])
    return np.split(numbers[1 + count:], np.cumsum(numbers[1:count].astype(int)))


def summarize(values: np.ndarray) -> bytes:
    """The summary of some values."""
    return pack(shrink([np.asarray(values, dtype="<f8")]))


def merge(a: bytes, b: bytes) -> bytes:
    """The summary of all values of two summaries."""
    first, second = unpack(a), unpack(b)
    size = max(len(first), len(second))
    none = [np.empty(0)]
    first, second = (levels + none * (size - len(levels)) for levels in (first, second))
    return pack(shrink([np.concatenate(pair) for pair in zip(first, second)]))


def shrink(levels: list[np.ndarray]) -> list[np.ndarray]:
    """Move every other value of full levels up until none is full."""
    at = 0
    while at < len(levels):
        values = levels[at]
        if len(values) >= LEVEL_SIZE:
            values = np.sort(values)
            even = len(values) // 2 * 2
            if at + 1 == len(levels):
                levels.append(np.empty(0))
            levels[at + 1] = np.concatenate([levels[at + 1], values[:even:2]])
            levels[at] = values[even:]
        at += 1
    return levels


def quantiles(summary: bytes, shares: list[float]) -> tuple[int, list[float]]:
    """The number of values, which is exact, and the values at ``shares`` of their ascending order."""
    levels = unpack(summary)
    values = np.concatenate(levels)
    weights = np.repeat(2 ** np.arange(len(levels)), list(map(len, levels)))
    order = np.argsort(values, kind="stable")
    ranks = np.cumsum(weights[order])
    at = np.searchsorted(ranks, np.array(shares) * ranks[-1])
    return int(ranks[-1]), values[order][np.minimum(at, len(values) - 1)].tolist()
