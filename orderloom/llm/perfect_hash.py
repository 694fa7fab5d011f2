"""A minimal perfect hash function, based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing" (2017)."""

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import hash_to_bucket, lengths_to_offsets, mix_hash64

_BITS_PER_KEY = 2


def _bit_position(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return hash_to_bucket(keys ^ mix_hash64(np.array([level])), 64 * n_words)


class PerfectHash(NamedTuple):
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without collisions, using about 3.3 bits per key.

    Each level is a bit array. A key sets its bit in the first level where it has no collision, and its slot is that
    bit's rank (the number of set bits before it). ``bits`` holds all levels, and ``level_words`` holds their sizes in
    64-bit words.
    """

    bits: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _bit_position(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.zeros(0, "<u8"), *levels]),
            np.array([len(bits) for bits in levels], np.int64),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        level_starts = lengths_to_offsets(self.level_words)
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words):
            positions = _bit_position(keys[unresolved], level, n_words)
            word_index = level_starts[level] + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self.bits[word_index] & mask != 0
            ranks = word_ranks[word_index] + np.bitwise_count(
                self.bits[word_index] & (mask - np.uint64(1))
            )
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
        return slots
