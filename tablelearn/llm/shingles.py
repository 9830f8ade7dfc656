"""Sets of hashed word shingles, as sorted arrays."""

from __future__ import annotations

import numpy as np
import xxhash

from tablelearn.llm.texts import words

CACHED = 80_000  # words that a worker remembers
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


class ShingleHasher(dict):
    """Hashes of words, kept while a worker meets them again."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingle hashes: `size` words each, or the whole sequence of a shorter text."""
        found = words(text)
        h = np.fromiter(map(self.__getitem__, found), dtype=np.uint64, count=len(found))
        size = min(self.size, len(h))
        if not size:
            return h
        out = np.full(len(h) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            out = mixed(out + h[k:k + len(out)])
        out.sort()
        return out[np.concatenate(([True], out[1:] != out[:-1]))]
