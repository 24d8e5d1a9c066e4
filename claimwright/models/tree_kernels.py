"""Executor-side NumPy kernels for gradient boosting: binning, histograms and scoring over blocks of rows.

Like ``kernels``, this module imports nothing else from the package and is pickled by value for the workers.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 60_000

# Bin indices of several features are bit-packed into a code of this width and counted together in a table that
# fits in the CPU cache.
CODE_BITS = 12

# Residuals are summed in fixed point with this resolution, so sums are independent of row order and partitioning.
RESIDUAL_UNIT = 2.0**-24

# Low bits of a 64-bit accumulator reserved for the row count. The high bits sum the residuals (each at most 4 in
# magnitude), so a single addition updates both.
COUNT_BITS = 18


class Node(NamedTuple):
    """A tree node. A leaf adds ``value`` to the margin; a split routes rows above ``threshold`` to index ``right``."""

    value: float
    feature: int | None = None
    threshold: float = 0.0
    left: int = 0
    right: int = 0
    gain: float = 0.0


Tree = list[Node]

# Path from the root to a node: (feature, threshold, whether the threshold is exceeded) for each split.
Path = tuple[tuple[int, float, bool], ...]

# Packed bin codes, random sampling keys, labels (-1 or 1) and margins (half the log-odds).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Bins:
    """Each feature's ascending thresholds and the bit field storing its bin index (number of thresholds exceeded)."""

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.thresholds = thresholds
        self.fields, used_bits = {}, [0] * len(thresholds)
        for feature in sorted(
            range(len(thresholds)), key=lambda number: -len(thresholds[number])
        ):
            width = len(thresholds[feature]).bit_length()
            code = next(
                code for code, bits in enumerate(used_bits) if bits + width <= CODE_BITS
            )
            self.fields[feature] = code, used_bits[code], width
            used_bits[code] += width
        self.code_bits = used_bits[: max(1, np.count_nonzero(used_bits))]

    def encode(self, columns: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.code_bits), columns.shape[1]), np.uint16)
        for feature, (code, shift, _) in self.fields.items():
            codes[code] |= (
                np.searchsorted(self.thresholds[feature], columns[feature]).astype(
                    np.uint16
                )
                << shift
            )
        return codes

    def exceeds(self, codes: np.ndarray, feature: int, threshold: float) -> np.ndarray:
        code, shift, width = self.fields[feature]
        split_bin = int(self.thresholds[feature].searchsorted(threshold))
        return (codes[code] & ((2**width - 1) << shift)) > (split_bin << shift)

    def per_feature(self, per_code: Sequence[np.ndarray]) -> np.ndarray:
        """Marginalize per-code totals into totals by feature and bin."""
        totals = np.zeros(
            (len(self.fields), max(2**width for *_, width in self.fields.values())),
            per_code[0].dtype,
        )
        for feature, (code, shift, width) in self.fields.items():
            totals[feature, : 2**width] = (
                per_code[code].reshape(-1, 2**width, 2**shift).sum(axis=(0, 2))
            )
        return totals


def to_feature_matrix(rows: pa.Array) -> np.ndarray:
    """Convert arrays of doubles to a matrix of shape (n_features, n_rows). Nulls become NaN."""
    return np.ascontiguousarray(
        rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T
    )


def binned_blocks(
    bins: Bins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of ``values``, ``key`` and ``label`` into pickled blocks with margins initialized to 0.

    Each block has fewer than ``2 * BLOCK_ROWS`` rows.
    """

    def serialize_block(chunks: list[tuple]) -> pa.RecordBatch:
        codes, keys, signs = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        return pa.record_batch(
            {"block": [pickle.dumps((codes, keys, signs, np.zeros(len(keys))))]}
        )

    chunks, n_rows = [], 0
    for batch in (
        source.slice(start, BLOCK_ROWS)
        for source in batches
        for start in range(0, len(source), BLOCK_ROWS)
    ):
        keys, signs = batch["key"].to_numpy() >> 32, 2 * batch["label"].to_numpy() - 1
        chunks.append(
            (
                bins.encode(to_feature_matrix(batch["values"])),
                keys.astype(np.uint32),
                signs.astype(np.int8),
            )
        )
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield serialize_block(chunks)
            chunks, n_rows = [], 0
    if chunks:
        yield serialize_block(chunks)


def find_leaf_indices(
    tree: Tree, exceeds: Callable[[int, float], np.ndarray], number: int = 0
) -> np.ndarray:
    """Return the leaf index for each row, starting from the node at index ``number``."""
    node = tree[number]
    if node.feature is None:
        return np.min_scalar_type(-len(tree)).type(number)
    left = find_leaf_indices(tree, exceeds, node.left)
    right = find_leaf_indices(tree, exceeds, node.right)
    return left + exceeds(node.feature, node.threshold).view(np.int8) * (right - left)


def add_trees(
    margins: np.ndarray,
    trees: Sequence[Tree],
    exceeds: Callable[[int, float], np.ndarray],
) -> np.ndarray:
    for tree in trees:
        margins = margins + np.array([node.value for node in tree]).take(
            find_leaf_indices(tree, exceeds)
        )
    return margins


def advanced(bins: Bins, trees: Sequence[Tree], block: Block) -> Block:
    """Return the block with the predictions of ``trees`` added to its margins."""
    codes, keys, signs, margins = block
    return codes, keys, signs, add_trees(margins, trees, partial(bins.exceeds, codes))


def is_drawn(factor: int, offset: int, share: float, keys: np.ndarray) -> np.ndarray:
    """Return a mask that samples a fraction ``share`` of uniformly random 32-bit keys.

    Each combination of an odd ``factor`` and an ``offset`` selects a different sample.
    """
    return keys * np.uint32(factor) + np.uint32(offset) < round(share * 2**32)


def label_residuals(
    codes: np.ndarray, signs: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the first tree's targets: the signed labels, in units of ``RESIDUAL_UNIT``."""
    return signs / RESIDUAL_UNIT


def loss_residuals(
    bins: Bins,
    trees: Sequence[Tree],
    codes: np.ndarray,
    signs: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    """Return the negative log loss gradient in units of ``RESIDUAL_UNIT``, after adding ``trees`` to the margins."""
    residuals = np.tanh(add_trees(margins, trees, partial(bins.exceeds, codes)))
    residuals -= signs
    residuals *= -2 / RESIDUAL_UNIT
    return np.rint(residuals, out=residuals)


def node_histograms(
    bins: Bins,
    paths: Sequence[Path],
    draw: Callable,
    residuals: Callable,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield the count and residual sum of a partition's sampled rows by node, feature and bin."""
    accumulators = [_HistogramAccumulator(bins) for _ in paths]
    for codes, keys, signs, margins in blocks:
        sample_mask = draw(keys)
        for path, accumulator in zip(paths, accumulators):
            if not path:
                # Most rows are sampled, so zero-weighting the rest is cheaper than filtering them out.
                accumulator.add(codes, residuals(codes, signs, margins), sample_mask)
                continue
            node_mask = sample_mask
            for feature, threshold, is_above in path:
                node_mask = node_mask & (
                    bins.exceeds(codes, feature, threshold) == is_above
                )
            row_indices = np.flatnonzero(node_mask)
            node_codes = codes.take(row_indices, axis=1)
            accumulator.add(
                node_codes,
                residuals(
                    node_codes, signs.take(row_indices), margins.take(row_indices)
                ),
            )
    yield np.array([accumulator.per_feature() for accumulator in accumulators])


class _HistogramAccumulator:
    """Accumulates one node's bit-packed counts and residual sums by code, unpacking them before they can overflow."""

    def __init__(self, bins: Bins):
        self.bins, self.n_packed = bins, 0
        self.packed, self.counts, self.sums = np.zeros(
            (3, len(bins.code_bits), 2**CODE_BITS), np.int64
        )

    def add(
        self, codes: np.ndarray, residuals: np.ndarray, mask: np.ndarray | None = None
    ) -> None:
        if self.n_packed + len(residuals) >= 2**COUNT_BITS:
            self._unpack()
        self.n_packed += len(residuals)
        weights = residuals.astype(np.int64)
        weights <<= COUNT_BITS
        weights += 1
        if mask is not None:
            weights *= mask
        for table, code in zip(self.packed, codes):
            np.add.at(table, code.astype(np.intp), weights)

    def per_feature(self) -> np.ndarray:
        self._unpack()
        return np.stack(
            [self.bins.per_feature(self.counts), self.bins.per_feature(self.sums)],
            axis=-1,
        )

    def _unpack(self) -> None:
        self.counts += self.packed & (2**COUNT_BITS - 1)
        self.sums += self.packed >> COUNT_BITS
        self.packed[:], self.n_packed = 0, 0


def make_log_odds_predictor(trees: Sequence[Tree]) -> Callable[[pa.Array], pa.Array]:
    """Return a function that predicts log-odds from feature arrays using ``trees``."""

    def predict_log_odds(rows: pa.Array) -> pa.Array:
        columns = to_feature_matrix(rows)
        return pa.array(
            2
            * add_trees(
                np.zeros(len(rows)),
                trees,
                lambda feature, cutoff: columns[feature] > cutoff,
            )
        )

    return predict_log_odds
