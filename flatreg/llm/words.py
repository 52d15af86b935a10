"""Hashes of the words of a text and of its word n-grams, computed for all bytes at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd numbers that set apart the places in an n-gram, and the steps of the scatter function.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

LETTERS = np.arange(256)
WHITE_SPACE = (LETTERS == 32) | (LETTERS >= 9) & (LETTERS <= 13)
#: White space and all other ASCII characters but letters and digits.
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in LETTERS])


def scattered(x: np.ndarray) -> np.ndarray:
    """Each number spread over 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIERS[0]
    x = (x ^ (x >> np.uint64(29))) * MULTIPLIERS[1]
    return x ^ (x >> np.uint64(32))


#: A number for each byte; A-Z have those of a-z.
CODES = scattered(np.where((LETTERS >= 65) & (LETTERS <= 90), LETTERS + 32, LETTERS).astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=40)
def powers(bits: int) -> np.ndarray:
    """The first 2**bits powers of an odd number."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, MULTIPLIERS[3])]))


def word_hashes(text: str | None, between: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One hash for each word in order; `between` tells which bytes separate words."""
    letters = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    inside = ~between[letters]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    place = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    weights = powers(int(lengths.max()).bit_length())[place]
    return scattered(np.add.reduceat(CODES[letters[inside]] * weights, starts))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words, none if there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i : n + i] * MULTIPLIERS[i]
    return scattered(total)
