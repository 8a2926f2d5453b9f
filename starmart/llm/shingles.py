"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in order: words are separated by ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.array([], np.uint64)
    letters = data[inside[1:-1]]
    letters = (letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)).astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return mix(np.add.reduceat(letters * powers[place], first))


def shingle_set(text: str, n_words: int) -> np.ndarray:
    """The distinct shingles of ``n_words`` words, sorted; a shorter text is one shingle, a text without words none."""
    words = word_hashes(text)
    n = min(n_words, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        total = mix(total * _BASE + words[i: len(words) - n + 1 + i])
    return np.unique(total)
