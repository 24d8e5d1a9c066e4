"""Suffix filter for the Jaccard similarity join, using signatures small enough to shuffle with every posting.

Sorted by ascending frequency, a set starts with the shingles unique to it; the signature summarizes the remaining
suffix. Every suffix is bucketed using the same two schemes, and the differences in bucket sizes give a lower bound on
the Hamming distance between two suffixes (Xiao et al., 2008):

- A few bands by corpus frequency, storing each band's size. The shingles of a shared paragraph have the same
  frequency, so this distinguishes texts of any length that are composed of different paragraphs.
- Many buckets by hash, storing only the parity of each bucket's size. This detects scattered differences.

The filter has no false negatives: it never rejects a pair that meets the similarity threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from claimwright.llm.arrays import unpack

BANDS = 32
PARITY_BITS = 512

SIGNATURE = np.dtype(
    [
        ("size", "<u4"),
        ("n_shared", "<u4"),
        ("bands", "<u2", BANDS),
        ("parities", "<u8", PARITY_BITS // 64),
    ]
)


def compute_signature(size: int, shared: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Compute the signature of a set of ``size`` shingles from those that recur in the corpus and their frequencies."""
    bands = np.minimum(np.bincount(frequencies % BANDS, minlength=BANDS), 2**16 - 1)
    parities = (
        np.bincount((shared % PARITY_BITS).view(np.int64), minlength=PARITY_BITS) % 2
    )
    return np.array(
        (size, len(shared), bands, np.packbits(parities).view("<u8")), SIGNATURE
    ).tobytes()


def may_link(similarity: Fraction, lefts: pa.Array, rights: pa.Array) -> pa.Array:
    """Return whether each signature pair's upper bound on Jaccard similarity is at least ``similarity``."""
    left, right = (unpack(side, SIGNATURE)[0] for side in (lefts, rights))
    band_diff = np.abs(left["bands"].astype(np.int32) - right["bands"]).sum(axis=1)
    parity_diff = np.bitwise_count(left["parities"] ^ right["parities"]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = (
        left["n_shared"].astype(np.int64)
        + right["n_shared"]
        - np.maximum(band_diff, parity_diff)
    ) // 2
    min_union = left["size"].astype(np.int64) + right["size"] - max_overlap
    return pa.array(
        max_overlap * similarity.denominator >= min_union * similarity.numerator
    )
