"""Hashes of word sequences, computed over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def numbers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed 64-bit numbers that look random."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_STEP) + np.uint64(seed))


_BYTE_VALUES = numbers(256, 11)
_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(factor: int, size: int) -> np.ndarray:
    powers = np.full(size, factor, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class RollingHash:
    """Hashes of any parts of a byte string, from running sums."""

    def __init__(self, data: np.ndarray):
        self._size = 1 << max(16, len(data).bit_length())
        values = _BYTE_VALUES[data] * _powers(_FACTOR, self._size)[: len(data)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per part; equal bytes have equal hashes wherever they stand."""
        sums = self._sums[ends] - self._sums[starts]
        return mix(sums * _powers(_INVERSE, self._size)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word (a run of bytes other than ASCII white space)."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return RollingHash(data).between(edges[::2], edges[1::2])


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A-Z are lower-cased.  A shorter text is one run; one without words, or
    null, has none.
    """
    factors = numbers(words, 23) | np.uint64(1)
    for text in texts:
        found = word_hashes((text or "").encode().lower())
        if not len(found):
            yield found
            continue
        length = min(words, len(found))
        count = len(found) - length + 1
        total = np.full(count, length, dtype=np.uint64)
        for place in range(length):
            total += found[place : place + count] * factors[place]
        yield np.unique(mix(total))
