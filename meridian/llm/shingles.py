"""Hashed sets of neighbouring words, computed on the bytes of many texts at once."""

from __future__ import annotations

import numpy as np

from meridian.llm.passages import _constants, _mixed

WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[9, 10, 11, 12, 13, 32]] = True
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> list[np.ndarray]:
    """For each text between two ``offsets`` into ``data``: its distinct shingles, as sorted hashes.

    A-Z count as lower case, and words end at white space.  A text with fewer than ``size`` words has
    all of them as its one shingle, a text without words none.
    """
    low = int(offsets[0])
    data = _LOWER[data[low:offsets[-1]]]
    offsets = offsets - low
    n = len(data)
    if not n:
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    inside = ~_IS_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    # A text's first byte starts a word even right after a word of the text before.
    begins = offsets[:-1][offsets[:-1] < n]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    values, powers, inverse = _constants(1 << (n - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:n])])
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        joined += words[i:i + len(joined)] * _FACTORS[i]
    joined = _mixed(joined)
    of_text = np.searchsorted(starts, offsets)
    out = []
    for a, b in zip(of_text[:-1], of_text[1:]):
        if b - a >= size:
            out.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            part = (words[a:b] * _FACTORS[:b - a]).sum(dtype=np.uint64, keepdims=True)
            out.append(_mixed(part + _FACTORS[size + b - a]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
