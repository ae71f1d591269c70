"""Hashes of a text's words and runs of words, in numpy.

A word is a run of characters other than the six ASCII white-space
characters.  Hashes are 64-bit and the same on every machine, so those made by
different tasks can be compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACES = b" \t\n\v\f\r"
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, and which bytes belong to words."""
    inside = np.ones(256, bool)
    inside[list(_SPACES)] = False
    return scramble(np.arange(1, 257, dtype=np.uint64)), inside


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _block_words(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Polynomial hashes of a block's words, from running sums over its bytes, and their starts and ends."""
    values, inside = _byte_values()
    size = _BLOCK
    while size < len(block) + 1:
        size *= 2
    powers, inverse = _powers(size)
    data = np.frombuffer(block, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    return scramble((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word of a text; none for null.  ``lower`` lower-cases A-Z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return encoded_word_hashes(data.lower() if lower else data)


def encoded_word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a text in UTF-8."""
    return encoded_words(data)[0]


def encoded_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of each word of a text in UTF-8."""
    if len(data) <= _BLOCK:
        return _block_words(data)
    found, start = [], 0
    while start < len(data):
        end = min(start + _BLOCK, len(data))
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        hashes, starts, ends = _block_words(data[start:end])
        found.append((hashes, starts + start, ends + start))
        start = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return hashes, starts, ends


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words, in text order; none if there are fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    grams = hashes[:size].copy()
    for k in range(1, n):
        grams = grams * np.uint64(_FACTOR) + hashes[k:k + size]
    return scramble(grams)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's ``n``-word shingles.

    A text of fewer than ``n`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes = word_hashes(text)
    return distinct(gram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
