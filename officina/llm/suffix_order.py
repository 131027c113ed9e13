"""Suffix arrays by the difference-cover algorithm, in whole-array steps.

Suffixes that start at two of every three places are the sample. They are named by the
order of their first three symbols; if names repeat, the suffixes of the names are sorted
the same way. Each other suffix is one symbol followed by a sampled one, so the sample's
order sorts the rest, and one search per kind of sampled suffix merges both.
"""

from __future__ import annotations

import numpy as np


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Numbers that sort like the rows of the columns; equal rows get equal numbers."""
    bits = max(1, int(max(c.max(initial=0) for c in columns)).bit_length())
    if bits * len(columns) <= 63:
        packed = columns[0].astype(np.int64)
        for column in columns[1:]:
            packed = packed << bits | column
        return packed
    ranks = columns[0]
    for column in columns[1:]:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int64)
        ranks = ranks << 32 | np.unique(column, return_inverse=True)[1]
    return ranks


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols``, positive integers, in sorted order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    text = np.concatenate((symbols.astype(np.int64), np.zeros(4, dtype=np.int64)))
    # Place n, an empty suffix, joins the sample if place n - 1 needs it.
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triples, names = np.unique(_ranks(text[sample], text[sample + 1], text[sample + 2]), return_inverse=True)
    if len(triples) < len(sample):
        order = sample[suffix_array(names + 1)]
    else:
        order = sample[np.argsort(names)]
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    order = order[order < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_ranks(text[rest], rank[rest + 1]), kind="stable")]
    before = np.arange(len(rest))
    for kind in (1, 2):
        own = order[order % 3 == kind]
        both = np.concatenate((own, rest))
        keys = _ranks(text[both], rank[both + 1]) if kind == 1 else \
            _ranks(text[both], text[both + 1], rank[both + 2])
        before += np.searchsorted(keys[:len(own)], keys[len(own):])
    merged = np.full(n, -1, dtype=np.int64)
    merged[before] = rest
    merged[merged < 0] = order
    return merged
