"""One-permutation MinHash with optimal densification, cut into band keys.

One pass puts each shingle hash into one of ``bins`` equal ranges of the hash
space and keeps the smallest of each.  A bin without a shingle borrows the value
of another: it tries bins in an order that depends only on its own number
until it finds one that is filled, so two sets borrow alike and equal values
stay an unbiased estimate of their Jaccard similarity.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from subscope.llm.words import scramble


@lru_cache(maxsize=8)
def _layout(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The lower edge of each bin, and the order in which each bin tries the others."""
    edges = np.array([(k << 64) // bins for k in range(bins)], np.uint64)
    own = np.arange(bins, dtype=np.uint64)[:, None] * np.uint64(bins)
    tries = np.argsort(scramble(own + np.arange(bins, dtype=np.uint64) + np.uint64(1)), axis=1)
    return edges, tries


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One value per bin for a sorted, non-empty set of shingle hashes."""
    edges, tries = _layout(bins)
    first = np.searchsorted(shingles, edges)
    ends = np.append(first[1:], len(shingles))
    filled = first < ends
    values = shingles[np.minimum(first, len(shingles) - 1)]
    if filled.all():
        return values
    donors = tries[np.arange(bins), filled[tries].argmax(axis=1)]
    return np.where(filled, values, values[donors])


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values; none for an empty set."""
    if not len(shingles):
        return np.empty(0, np.uint64)
    values = signature(shingles, bands * rows).reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return keys
