"""64-bit fingerprints of words and of sliding windows of words."""

from collections.abc import Collection

import numpy as np
import xxhash

from claimwright.llm.arrays import distinct

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
MULTIPLIER = 0x9E3779B97F4A7C15


def hash_each(items: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits and on the seed."""
    mixed = (values + np.uint64(seed * MULTIPLIER % 2**64)) * np.uint64(MULTIPLIER)
    for shift in (32, 29):
        mixed = (mixed ^ mixed >> shift) * np.uint64(MULTIPLIER)
    return mixed ^ mixed >> 32


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` hashes by combining its two halves."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    half_width = width // 2
    half_hashes = window_hashes(hashes, half_width)
    combined = (
        half_hashes[:-half_width] * np.uint64(pow(MULTIPLIER, half_width, 2**64))
        + half_hashes[half_width:]
    )
    return (
        combined[:-1] * np.uint64(MULTIPLIER) + hashes[width - 1 :]
        if width % 2
        else combined
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def shingle_set(width: int, text: bytes) -> np.ndarray:
    """Return sorted, distinct shingle hashes of the ASCII-lowercased text. Under ``width`` words form one shingle."""
    word_hashes = hash_each(text.lower().split())
    return distinct(window_hashes(word_hashes, max(1, min(width, len(word_hashes)))))
