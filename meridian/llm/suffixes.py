"""Suffix order of a byte string by the difference-cover method, on number arrays."""

from __future__ import annotations

import numpy as np


def _names(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of the rows that the keys form; the first key counts most."""
    name = keys[0].astype(np.int64)
    for key in keys[1:]:
        name = np.unique(name, return_inverse=True)[1] * (int(key.max(initial=0)) + 1) + key
    return np.unique(name, return_inverse=True)[1] + 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (non-negative), in lexicographic order.

    Suffixes that start at a position not divisible by three are the sample.  Their first three
    symbols are sorted and replaced by names; where names repeat, the string of names is ordered in
    the same way.  The other suffixes follow from their first symbol and the order of the sample, and
    are merged into it: any two suffixes can be compared at most two symbols further on, in the sample.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(4, np.int64)])
    # With n + 1 among the positions, the names of the first third always end with a smallest one.
    one, two = np.arange(1, n + 2, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([one, two])
    names = _names(s[sample], s[np.minimum(sample + 1, n + 3)], s[np.minimum(sample + 2, n + 3)])
    if names.max() < len(names):
        ranked = np.empty(len(names), np.int64)
        ranked[suffix_order(names)] = np.arange(1, len(names) + 1)
        names = ranked
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names
    one, two, rest = one[one < n], two[two < n], np.arange(0, n, 3)
    top = int(rank.max()) + 1

    single = lambda i: s[i] * top + rank[i + 1]
    rest = rest[np.argsort(single(rest), kind="stable")]
    one, two = (x[np.argsort(rank[x], kind="stable")] for x in (one, two))
    pairs = _names(s[np.concatenate([rest, two])], s[np.concatenate([rest, two]) + 1]) * top
    rest_key, two_key = pairs[:len(rest)] + rank[rest + 2], pairs[len(rest):] + rank[two + 2]

    sampled = np.concatenate([one, two])
    sampled = sampled[np.argsort(rank[sampled], kind="stable")]
    place = np.arange(len(rest)) + np.searchsorted(single(one), single(rest)) + np.searchsorted(two_key, rest_key)
    order = np.empty(n, np.int64)
    free = np.ones(n, bool)
    free[place] = False
    order[place] = rest
    order[free] = sampled
    return order


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` (marked in an array as long as ``data``) begin ``length`` bytes that another one begins too."""
    order = suffix_order(data)
    order = order[starts[order]]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    a, b = order[:-1], order[1:]
    # Eight bytes at a time; the last step overlaps the one before.
    for at in [*range(0, length - 8, 8), length - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    found = np.zeros(len(data), bool)
    found[a] = found[b] = True
    return found
