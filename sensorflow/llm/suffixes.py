"""Suffix arrays of integer strings by the difference-cover algorithm, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; symbols are positive integers below 2**31.

    The suffixes that start at positions 1 and 2 of every three are sorted by
    their first three symbols and named by rank.  While names repeat, the string
    of names is sorted in the same way.  The suffixes at the other positions are
    sorted by their symbol and the next one's rank, then merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    width = int(s.max()) + 1
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    head, tail = s[sample] * width + s[sample + 1], s[sample + 2]
    order = np.lexsort((tail, head))
    new = np.concatenate([[True], (head[order][1:] != head[order][:-1]) | (tail[order][1:] != tail[order][:-1])])
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(new)
    if not new.all():
        order = suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    ranked = sample[order]
    ranked = ranked[ranked < n]

    span = len(sample) + 2
    rest = np.arange(0, n, 3)
    by_next = s[rest] * span + rank[rest + 1]
    rest = rest[np.argsort(by_next, kind="stable")]
    first, second = ranked[ranked % 3 == 1], ranked[ranked % 3 == 2]
    before = np.searchsorted(s[first] * span + rank[first + 1], s[rest] * span + rank[rest + 1])
    pairs = np.unique(np.concatenate([s[second] * width + s[second + 1], s[rest] * width + s[rest + 1]]),
                      return_inverse=True)[1]
    before += np.searchsorted(pairs[:len(second)] * span + rank[second + 2],
                              pairs[len(second):] * span + rank[rest + 2])
    merged = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    merged[place] = rest
    others = np.ones(n, bool)
    others[place] = False
    merged[others] = ranked
    return merged
