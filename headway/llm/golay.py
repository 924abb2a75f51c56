"""Fuzzy keys from the perfect binary Golay code.

Every 23-bit word lies within 3 bits of exactly one codeword.  Taking as a
word's keys all codewords within 4 bits (one, or six for words at distance 3),
any two words that differ in at most 2 bits share a key: a word between them, at
most one bit from each, has its codeword within 4 bits of both.
"""

from __future__ import annotations

from functools import cache

import numpy as np

LENGTH, CHECKS = 23, 11
GENERATOR = 0b101011100011
MOST_KEYS = 6


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, as a polynomial over GF(2), by the generator."""
    words = words.copy()
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        words ^= np.where((words >> bit) & 1, GENERATOR << (bit - CHECKS), 0)
    return words


@cache
def _steps() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder: what to add to a word to get its codewords within 4 bits, and how many there are."""
    high = np.arange(1 << (LENGTH - CHECKS), dtype=np.int64) << CHECKS
    codewords = high | _remainders(high)
    steps, counts = np.zeros((1 << CHECKS, MOST_KEYS), np.int64), np.zeros(1 << CHECKS, np.int64)
    for remainder in range(1 << CHECKS):
        near = codewords ^ remainder  # all words with this remainder
        near = near[np.bitwise_count(near) <= 4]
        steps[remainder, : len(near)], counts[remainder] = near, len(near)
    return steps, counts


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (12 bits) of the codewords within 4 bits of each 23-bit word, and how many count."""
    steps, counts = _steps()
    remainder = _remainders(words)
    return (words[:, None] ^ steps[remainder]) >> CHECKS, counts[remainder]
