"""Suffix arrays by prefix doubling, on whole arrays at a time.

Suffixes are first sorted by their first bytes.  Where that leaves several
equal, each is ranked by the rank of the suffix that follows its known part,
which doubles the part known in every round.  Suffixes that have found their
place are not looked at again.
"""

from __future__ import annotations

import numpy as np

#: Bytes in the first key: nine bits each, as a text's end sorts before every byte.
FIRST, BITS = 7, np.int64(9)


def suffix_array(data: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``data`` in sorted order."""
    size = len(data)
    values = np.zeros(size + FIRST, dtype=np.int64)
    values[:size] = np.frombuffer(data, dtype=np.uint8)
    values[:size] += 1
    key = np.zeros(size, dtype=np.int64)
    for ahead in range(FIRST):
        key = (key << BITS) | values[ahead : ahead + size]
    order = np.argsort(key)
    slots, suffixes, key = np.arange(size), order, key[order]
    rank = np.zeros(size, dtype=np.int64)
    known = FIRST
    while len(slots):
        # The rank of equal suffixes is the first place that they take up together.
        new = np.ones(len(slots) + 1, dtype=bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[suffixes] = slots[new[:-1]][np.cumsum(new[:-1]) - 1]
        open_ = ~(new[:-1] & new[1:])
        slots, suffixes = slots[open_], suffixes[open_]
        after = suffixes + known
        inside = after < size
        key = rank[suffixes] * (size + 1)
        key[inside] += rank[after[inside]] + 1
        by_key = np.argsort(key)
        suffixes, key = suffixes[by_key], key[by_key]
        order[slots] = suffixes
        known *= 2
    return order
