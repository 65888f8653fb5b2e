"""Sets of word shingles as sorted 64-bit hashes, worked out with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3] * 4, np.uint64)
_ORDER[4:] *= np.arange(3, 27, 2, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2^64."""
    global _powers
    while _powers.shape[1] < size:
        have = _powers.shape[1]
        step = np.array([[pow(_BASE, have, 1 << 64)], [pow(_INVERSE, have, 1 << 64)]], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], 1)
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, A-Z lowered. Words are what stands between spaces, tabs and line breaks."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    powers = _power_tables(data.size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[data] + np.uint64(1)) * powers[0, : data.size])])
    return mix((sums[ends] - sums[starts]) * powers[1, starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words, as sorted hashes; a shorter text is one run, one without words none."""
    if not text:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(text)
    if not hashes.size:
        return np.zeros(0, np.uint64)
    width = min(words, hashes.size)
    sums = np.full(hashes.size - width + 1, width, np.uint64)
    for k in range(width):
        sums += hashes[k : hashes.size - width + 1 + k] * _ORDER[k]
    return np.unique(mix(sums))
