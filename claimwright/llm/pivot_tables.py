"""Find pairs of 64-bit fingerprints within a small Hamming distance, using distances to fixed pivots as a filter.

By the triangle inequality, two fingerprints' distances to any pivot differ by at most their distance to each other.
A pair can therefore be pruned as soon as its distances to one pivot differ by more than the radius.

The pivots are the 64 Hadamard codewords, each 32 bits from all others. With these pivots, a pair's squared differences
sum to 64 times its Hamming distance, so every pair further apart than the radius squared is pruned.
"""

from collections.abc import Iterator

import numpy as np

from claimwright.llm.arrays import concat_ranges, batch_slices_by_size

BITS = 64

_POSITIONS = np.arange(BITS, dtype=np.uint8)
PIVOTS = (
    np.packbits(np.bitwise_count(_POSITIONS[:, None] & _POSITIONS) % 2, axis=1)
    .view(np.uint64)
    .ravel()
)

PAIRS_PER_STEP = 2**19

# The first few pivots prune most pairs, so pivots are checked in progressively larger slices.
PIVOT_STEPS = (slice(1, 2), slice(2, 3), slice(3, 5), slice(5, 9), slice(9, BITS))


def build_distance_table(fingerprints: np.ndarray) -> np.ndarray:
    """Build a Hamming distance matrix with one row per pivot and one column per fingerprint."""
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]).view(
        np.int8
    )


def find_candidate_pairs(
    distances: np.ndarray, cell_ids: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield batches of same-cell pairs whose pivot distances differ by at most ``radius``, as 2 x n index arrays.

    ``cell_ids`` gives each fingerprint's cell. Each cell is scanned in order of distance to the first pivot, so the
    pairs that this pivot would prune are never generated.
    """
    sort_keys = cell_ids.astype(np.int64) * 4 * BITS + distances[0]
    order = np.argsort(sort_keys)
    distances = distances[:, order]
    sort_keys = sort_keys[order]
    indices = np.arange(len(order))
    n_candidates = sort_keys.searchsorted(sort_keys + radius, "right") - indices - 1
    for batch in batch_slices_by_size(n_candidates, PAIRS_PER_STEP):
        left = indices[batch].repeat(n_candidates[batch])
        right = concat_ranges(indices[batch] + 1, n_candidates[batch])
        for pivots in PIVOT_STEPS:
            differences = distances[pivots].take(left, axis=1) - distances[pivots].take(
                right, axis=1
            )
            within_radius = np.flatnonzero(np.abs(differences).max(axis=0) <= radius)
            left = left[within_radius]
            right = right[within_radius]
        yield np.stack([order[left], order[right]])


def find_pairs_within_radius(
    fingerprints: np.ndarray, cell_ids: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs from ``find_candidate_pairs`` whose exact Hamming distance is at most ``radius``."""
    for pairs in find_candidate_pairs(
        build_distance_table(fingerprints), cell_ids, radius
    ):
        yield pairs[
            :,
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]]) <= radius,
        ]
