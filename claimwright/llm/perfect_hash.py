"""Minimal perfect hashing of 64-bit keys using a cascade of bit arrays (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array with two bits per key, and places those that do not collide. A
key's slot is the number of set bits before its own, so n keys map to slots 0 to n - 1 using under four bits per key.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from claimwright.llm.arrays import distinct, lengths_to_offsets
from claimwright.llm.fingerprints import mix_hashes

ABSENT = -1
BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over a fixed set of keys.

    ``words`` holds the concatenated bit arrays, ``level_starts`` the word offset of each level, ``ranks`` the number
    of set bits before each word, and ``keys`` the key in each slot.
    """

    words: np.ndarray
    level_starts: np.ndarray
    ranks: np.ndarray
    keys: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or ``ABSENT``. Unknown keys can also hash to a slot, so the stored key is checked."""
        slots = self._unverified_slots(keys)
        hits = np.flatnonzero(slots != ABSENT)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = ABSENT
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), ABSENT)
        remaining = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_starts.tolist())):
            positions = _bit_positions(keys[remaining], level, end - start)
            word_indices = start + (positions >> 6).view(np.int64)
            masks = np.uint64(1) << (positions & 63)
            words = self.words[word_indices]
            is_set = words & masks != 0
            slots[remaining[is_set]] = (
                self.ranks[word_indices] + np.bitwise_count(words & (masks - 1))
            )[is_set]
            remaining = remaining[~is_set]
        return slots


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash over the distinct int64 keys. The result does not depend on input order."""
    keys = distinct(keys)
    levels, remaining = [np.empty(0, np.uint64)], keys
    while len(remaining):
        n_words = BITS_PER_KEY * len(remaining) // 64 + 1
        positions = _bit_positions(remaining, len(levels) - 1, n_words).view(np.int64)
        has_one_key = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
        remaining = remaining[~has_one_key[positions]]
    words = np.concatenate(levels)
    perfect_hash = PerfectHash(
        words,
        np.cumsum(list(map(len, levels))),
        lengths_to_offsets(np.bitwise_count(words)),
        keys.copy(),
    )
    perfect_hash.keys[perfect_hash._unverified_slots(keys)] = keys
    return perfect_hash


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix_hashes(keys.view(np.uint64), level) >> 32) * np.uint64(
        64 * n_words
    ) >> 32
