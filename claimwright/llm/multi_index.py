"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012): one hash table per substring of a binary code.

With m tables, a code within ``f * m + a`` bits of a query is, by the pigeonhole principle, within ``f`` bits of it in
one of the first ``a + 1`` substrings, or within ``f - 1`` in one of the others. Only those buckets are probed.

Each table is partitioned by the leading bits of its substring. A query probes a partition only if that prefix is
within its bit-flip budget, and the remaining budget sets the Hamming radius for the buckets in the partition.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from claimwright.llm.arrays import lengths_to_offsets, concat_ranges
from claimwright.llm.binary_codes import hamming

MIN_SUBSTRING_BITS = 16

# One bucket lookup costs as much as scanning the bucket ids of this many rows. Both methods return the same rows.
PROBE_COST = 16


@dataclass(frozen=True)
class Layout:
    """Bit layout of the codes: each substring has ``prefix_bits`` that select a partition, then ``bucket_bits``."""

    code_bits: int
    n_tables: int
    prefix_bits: int
    bucket_bits: int

    @classmethod
    def for_rows(cls, n_rows: int, code_bits: int, rows_per_partition: int) -> Self:
        """Build a layout whose substring length grows with log2(n_rows), giving about one unrelated code per bucket."""
        n_tables = math.ceil(
            code_bits / max(MIN_SUBSTRING_BITS, math.log2(max(n_rows, 1)))
        )
        n_bits = code_bits // n_tables
        prefix_bits = min(
            n_bits, math.ceil(math.log2(max(1, n_rows / rows_per_partition)))
        )
        return cls(code_bits, n_tables, prefix_bits, n_bits - prefix_bits)

    def addresses(
        self, codes: np.ndarray, tables: Sequence[int] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each code's partition and bucket in ``tables`` (default: all). Partition ids are globally unique."""
        n_bits = self.prefix_bits + self.bucket_bits
        tables = np.array(tables or range(self.n_tables))
        bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)[
            :, : self.n_tables * n_bits
        ]
        substrings = bits.reshape(len(codes), self.n_tables, n_bits)[:, tables] @ (
            1 << np.arange(n_bits)[::-1]
        )
        prefixes, buckets = np.divmod(substrings, 1 << self.bucket_bits)
        return tables << self.prefix_bits | prefixes, buckets

    def flips(self, radius: int | np.ndarray) -> np.ndarray:
        """Return the number of bit flips needed in each table's substring to find every code within ``radius``."""
        return (radius - np.arange(self.n_tables)) // self.n_tables

    def radius_covered(self, n_flips: int) -> int:
        """Return the Hamming radius covered by ``n_flips`` bit flips in every table."""
        return (n_flips + 1) * self.n_tables - 1

    def visits(self, codes: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the partitions to probe for each query."""
        masks = _FlipMasks(self.prefix_bits)
        for partitions, radius in zip(self.addresses(codes)[0], radii):
            yield np.concatenate(
                [
                    partition ^ masks.within(n)
                    for partition, n in zip(partitions, self.flips(radius))
                ]
            )

    def substring_masks(self) -> np.ndarray:
        tables = np.arange(self.code_bits) // (self.prefix_bits + self.bucket_bits)
        return np.packbits(tables == np.arange(self.n_tables)[:, None], axis=1).view(
            np.uint64
        )


class Partition:
    """Bucket index for one partition of one hash table."""

    def __init__(self, layout: Layout, number: int, codes: np.ndarray):
        self._layout = layout
        self._number = number
        self._table = number >> layout.prefix_bits
        buckets = layout.addresses(codes, [self._table])[1].ravel()
        self._rows = np.argsort(buckets)
        self._buckets = buckets[self._rows].astype(
            np.min_scalar_type((1 << layout.bucket_bits) - 1)
        )
        self._words = np.ascontiguousarray(codes[self._rows].T)
        self._sizes = np.bincount(buckets, minlength=1 << layout.bucket_bits).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._masks = _FlipMasks(layout.bucket_bits)
        self._earlier_substrings = layout.substring_masks()[: self._table, :, None]

    def probe(
        self, codes: np.ndarray, radii: np.ndarray, max_distances: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe at each query's radius and yield the rows found within its maximum distance, with their distances.

        Rows that an earlier table also finds are skipped, so each match is returned once across all partitions.
        """
        partitions, buckets = (
            addresses.ravel()
            for addresses in self._layout.addresses(codes, [self._table])
        )
        flips = self._layout.flips(radii[:, None])
        flips_left = flips[:, self._table] - np.bitwise_count(partitions ^ self._number)
        queries = zip(
            codes,
            buckets.tolist(),
            flips_left.tolist(),
            max_distances.tolist(),
            flips[:, : self._table, None],
        )
        for code, bucket, n_flips, max_distance, earlier_flips in queries:
            positions = self._in_buckets_around(bucket, n_flips)
            words = self._words.take(positions, axis=1)
            distances = hamming(words.T, code)
            matches = np.flatnonzero(distances <= max_distance)
            diff_bits = self._earlier_substrings & (
                words.take(matches, axis=1) ^ code[:, None]
            )
            matches = matches[
                (
                    np.bitwise_count(diff_bits).sum(axis=1, dtype=np.uint8)
                    > earlier_flips
                ).all(axis=0)
            ]
            yield self._rows[positions[matches]], distances[matches]

    def _in_buckets_around(self, bucket: int, n_flips: int) -> np.ndarray:
        masks = self._masks.within(n_flips)
        if len(masks) * PROBE_COST > len(self._buckets):
            return np.flatnonzero(np.bitwise_count(self._buckets ^ bucket) <= n_flips)
        return concat_ranges(self._starts[bucket ^ masks], self._sizes[bucket ^ masks])


class _FlipMasks:
    """All bit masks of a given width, sorted by Hamming weight."""

    def __init__(self, n_bits: int):
        weights = np.bitwise_count(np.arange(1 << n_bits))
        self._masks = np.argsort(weights, kind="stable")
        self._ends = lengths_to_offsets(np.bincount(weights)).tolist()

    def within(self, n_flips: int) -> np.ndarray:
        return self._masks[: self._ends[min(max(n_flips + 1, 0), len(self._ends) - 1)]]
