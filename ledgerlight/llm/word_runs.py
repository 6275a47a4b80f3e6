"""Words of a text, and hashes of runs of words, as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` words, in order; none if there are fewer."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    mixed = np.full(count, length, np.uint64)
    for k in range(length):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
