"""A minimal perfect hash: n keys to the places 0 to n-1, in about four bits a key.

Keys are hashed into a bit array of twice their number.  Those alone in their place set its
bit; the others move on to the next, smaller array (Limasset et al., 2017).  A key's place in
the result is the number of bits set before its own.  A key that was not there when the hash
was built gets some place or none, so the caller keeps a fingerprint per place.
"""

from __future__ import annotations

import numpy as np

from vitrina.llm.wordarrays import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIX, _LOW = np.uint64(6), np.uint64(63)


class PerfectHash:
    """Distinct keys, each given by 64 bits and a 32-bit mark."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes = sizes
        self.words = words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray, marks: np.ndarray) -> PerfectHash:
        sizes, parts = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = 64 * (1 + 2 * len(keys) // 64)
            place = _places(keys, marks, len(sizes), size)
            held = np.bincount(place.astype(np.int64), minlength=size)
            parts.append(np.packbits(held == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = held[place] > 1
            keys, marks = keys[left], marks[left]
        return cls(sizes, np.concatenate(parts))

    def find(self, keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The place of every key; -1 for some of the keys that are not in the hash."""
        found, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = _places(keys[left], marks[left], level, size)
            word, bit = base + (place >> _SIX).astype(np.int64), place & _LOW
            own = self.words[word] >> bit
            hit = (own & np.uint64(1)).astype(bool)
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left, base = left[~hit], base + size // 64
        return found


def _places(keys: np.ndarray, marks: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * int(_STEP) % (1 << 64))
    return mix(mix(keys ^ seed) + marks.astype(np.uint64)) % np.uint64(size)
