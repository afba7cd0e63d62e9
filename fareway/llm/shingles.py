"""Words and word shingles as 64-bit hashes, in NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

from fareway.llm.shipping import ship_by_value

CACHED_WORDS = 500_000
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hash of each word (bytes), computed when first asked for."""

    def __missing__(self, word):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def word_groups(words: np.ndarray, size: int, skip: int = 1) -> np.ndarray:
    """Hashes of all groups of ``size`` words, ``skip`` places apart, in text order."""
    count = max(0, len(words) - (size - 1) * skip)
    total = np.full(count, size * 64 + skip, np.uint64)
    for k in range(size):
        total = total * STEP + words[k * skip : k * skip + count]
    return mixed(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, no words give none."""
    return np.unique(word_groups(words, min(size, len(words)))) if len(words) else words


ship_by_value(__name__)
