"""Bin packing using bin completion, a branch-and-bound search over whole bins (Korf, 2003).

Best-fit decreasing provides the initial incumbent. Each branch takes the largest remaining item and tries the
undominated completions of its bin, fullest first. Using fewer bins than the incumbent limits the total wasted
capacity, and a branch is pruned once it exceeds that budget.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np

# One search step is either selecting an item or this many shifts of a subset-sum bitset.
SHIFTS_PER_STEP = 32

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """The item sizes in each bin, and whether the bin count is proven optimal."""

    bins: list[Bin]
    is_optimal: bool


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins, free_spaces = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(free_spaces, (size, 0))
        free_space, bin_index = (
            free_spaces.pop(position)
            if position < len(free_spaces)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        insort(free_spaces, (free_space - size, bin_index))
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound from the total size plus the space beside large items that smaller ones cannot fill."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    lengths = np.arange(capacity + 1)
    residual_space = np.where(2 * lengths < capacity, counts[::-1], 0) * lengths
    waste = max(0, np.cumsum(residual_space - counts * lengths).max())
    return -(-(sum(sizes) + int(waste)) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Packing:
    """Pack items of size 1 to ``capacity``, returning the best packing found within ``max_steps`` search steps.

    A deep search rarely backtracks to its first choices, so the step budget is split between two completion orders:
    balanced sizes first, which saves small items for later, and large sizes first, which places hard-to-fit items early.
    """
    packing = Packing(best_fit_decreasing(sizes, capacity), False)
    bound = bin_count_lower_bound(sizes, capacity)
    for large_first in (False, True):
        if not packing.is_optimal:
            packing = _improve_packing(
                packing.bins,
                bound,
                _Search(sizes, capacity, max_steps // 2, large_first),
            )
    return packing


def _improve_packing(incumbent: list[Bin], bound: int, search: "_Search") -> Packing:
    capacity = search.capacity
    search.waste_left = (len(incumbent) - 1) * capacity - sum(map(sum, incumbent))
    branches, bins = [search.completions()], []
    while branches and len(incumbent) > bound and search.steps_left > 0:
        del bins[len(branches) - 1 :]
        completed_bin = next(branches[-1], None)
        if completed_bin is None:
            branches.pop()
        elif search.n_items:
            bins.append(completed_bin)
            branches.append(search.completions())
        else:
            search.waste_left -= (len(incumbent) - len(bins) - 1) * capacity
            incumbent = [*bins, completed_bin]
    # An interrupted branch may still beat the incumbent once best-fit decreasing packs the remaining items.
    remaining = Counter(chain(*incumbent)) - Counter(chain(*bins))
    incumbent = min(
        incumbent,
        bins + best_fit_decreasing(list(remaining.elements()), capacity),
        key=len,
    )
    return Packing(incumbent, len(incumbent) == bound or search.steps_left > 0)


class _Search:
    """Search state for the unpacked items. Generators remove items before yielding and restore them on backtracking."""

    def __init__(
        self, sizes: Sequence[int], capacity: int, max_steps: int, large_first: bool
    ):
        self.capacity = capacity
        self.steps_left = max_steps
        self.waste_left = 0
        self.n_items = 0
        self._counts = [0] * (capacity + 1)
        self._size_bits = 0
        self._large_first = large_first
        for size in sizes:
            self._put(size)

    def completions(self) -> Iterator[Bin]:
        """Yield undominated bins for the largest item within the waste budget: fullest first, then fewest items."""
        largest = self._size_bits.bit_length() - 1
        self._take(largest)
        free_space = self.capacity - largest
        for total in self._reachable_totals(free_space):
            waste = free_space - total
            if waste > self.waste_left:
                break
            for n_items in range(min(self.n_items, total // self._next_size(1)) + 1):
                for subset in self._fillings(total, n_items, largest):
                    if waste <= self.waste_left and not self._is_dominated(
                        subset, waste
                    ):
                        self.waste_left -= waste
                        yield largest, *subset
                        self.waste_left += waste
        self._put(largest)

    def _reachable_totals(self, free_space: int) -> Iterator[int]:
        """Yield subset sums up to ``free_space`` in descending order. An exact fit is yielded as soon as it is found."""
        sums = 1
        mask = (2 << free_space) - 1
        exact_fit_bit = 0
        self.steps_left -= 1 + free_space // SHIFTS_PER_STEP
        for size in compress(range(free_space + 1), self._counts):
            for _ in range(min(self._counts[size], free_space // size)):
                sums |= sums << size & mask
            if sums >> free_space and not exact_fit_bit:
                exact_fit_bit = 1 << free_space
                yield free_space
        sums ^= exact_fit_bit
        while sums:
            yield (total := sums.bit_length() - 1)
            sums ^= 1 << total

    def _fillings(self, total: int, n_items: int, max_size: int) -> Iterator[Bin]:
        """Yield each combination of ``n_items`` items of at most ``max_size`` that sums to ``total``."""
        if not n_items:
            yield from [()] if total == 0 else []
            return
        min_size = -(-total // n_items)
        max_size = min(max_size, total - (n_items - 1) * self._next_size(1))
        candidate_bits = (
            self._size_bits & (2 << max_size) - (1 << min_size)
            if min_size <= max_size
            else 0
        )
        while candidate_bits and self.steps_left > 0:
            size = (
                candidate_bits
                if self._large_first
                else candidate_bits & -candidate_bits
            ).bit_length() - 1
            candidate_bits ^= 1 << size
            max_copies = min(self._counts[size], n_items, total // size)
            for copies in range(1, max_copies + 1):
                self.steps_left -= 1
                self._take(size)
                for rest in self._fillings(
                    total - copies * size, n_items - copies, size - 1
                ):
                    yield (size,) * copies + rest
            self._put(size, max_copies)

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace part of ``subset`` without increasing waste."""
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_sizes |= (1 | single_item_sums | multi_item_sums) << gain
        self.steps_left -= len(subset) + waste // SHIFTS_PER_STEP
        return bool(dominating_sizes & self._size_bits)

    def _next_size(self, min_size: int) -> int:
        """Return the smallest remaining size of at least ``min_size``, or ``capacity + 1`` if there is none."""
        size_bits = self._size_bits >> min_size
        return (
            min_size + (size_bits & -size_bits).bit_length() - 1
            if size_bits
            else self.capacity + 1
        )

    def _take(self, size: int) -> None:
        self.n_items -= 1
        self._counts[size] -= 1
        if not self._counts[size]:
            self._size_bits ^= 1 << size

    def _put(self, size: int, copies: int = 1) -> None:
        self.n_items += copies
        self._counts[size] += copies
        self._size_bits |= 1 << size
