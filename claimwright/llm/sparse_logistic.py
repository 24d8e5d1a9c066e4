"""L2-regularized logistic regression on sparse binary features, fitted with distributed L-BFGS.

Training rows stay on the executors: each pass sends the weights and collects the loss and one gradient sum per feature.
The objective is strongly convex, so a small gradient implies convergence to the unique minimum.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimwright.llm.arrays import lengths_to_offsets
from claimwright.sources.workspace import store

GRADIENT_TOLERANCE = 1e-5
MAX_PASSES = 2_000

# Limits on the L-BFGS history size. They affect the speed of convergence, not the solution.
HISTORY_STEPS = 60
HISTORY_BYTES = 256 * 1024**2

# Enough regularization to keep the intercept finite when all labels are the same.
INTERCEPT_PENALTY = 0.01

# Each task processes its rows in blocks of about this size.
BLOCK_BYTES = 2**21

# Approximate maximum fan-in of the tree reduction over per-task sums.
FAN_IN = 16

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic(rows: DataFrame, scales: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit on ``rows(label, features)`` and return the intercept and coefficients. Raise if the fit does not converge.

    ``features`` holds the 1-based int32 indices of the active features, each of which takes its scale as its value.
    The result is bitwise identical regardless of row order or partitioning.
    """
    rows = store(rows.select("label", "features"))
    scale_factors = np.append(1.0, scales)
    penalties = np.append(INTERCEPT_PENALTY, np.ones(len(scales)))
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(F.octet_length("features"))).first()
    n_partitions = min(
        (n_bytes or 0) // BLOCK_BYTES + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Cache NumPy blocks to avoid query planning and conversion on each of the many short passes.
    blocks = (
        rows.repartition(n_partitions)
        .rdd.mapPartitions(_blocks)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        weights = coefficients * scale_factors
        zero = np.zeros(1 + len(scale_factors))
        partial_sums = blocks.mapPartitions(
            lambda partition: [
                sum((block.sums(n_rows, weights) for block in partition), zero)
            ]
        )
        total = partial_sums.treeReduce(
            np.add, max(1, math.ceil(math.log(n_partitions, FAN_IN)))
        )
        return (
            total[0] + penalties @ coefficients**2 / 2,
            total[1:] * scale_factors + penalties * coefficients,
        )

    try:
        coefficients = minimise(objective, len(scale_factors))
    finally:
        blocks.unpersist()
    return float(coefficients[0]), coefficients[1:]


def minimise(objective: Objective, size: int) -> np.ndarray:
    """Minimise a convex objective, which returns its value and gradient, until the gradient norm is within tolerance."""
    history = deque(maxlen=max(3, min(HISTORY_STEPS, HISTORY_BYTES // (16 * size))))
    point = np.zeros(size)
    value, gradient = objective(point)
    step = -gradient / max(1.0, np.linalg.norm(gradient))
    for _ in range(MAX_PASSES):
        if np.linalg.norm(gradient) <= GRADIENT_TOLERANCE:
            return point
        next_value, next_gradient = objective(point + step)
        # Near the minimum, rounding can hide a decrease, but a non-positive directional derivative still implies one.
        if next_value < value or next_gradient @ step <= 0:
            if step @ (gradient_delta := next_gradient - gradient) > 0:
                history.append((step, gradient_delta))
            point = point + step
            value = next_value
            gradient = next_gradient
            step = -_inverse_hessian_times(history, gradient)
        else:
            slope = gradient @ step
            step = step * np.clip(slope / (slope - next_gradient @ step), 0.1, 0.9)
    raise RuntimeError(
        f"the gradient is still {np.linalg.norm(gradient):.3g} after {MAX_PASSES} passes"
    )


def _inverse_hessian_times(
    history: Sequence[tuple[np.ndarray, np.ndarray]], vector: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) to ``vector``, using past steps and their gradient deltas."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (
            alpha - gradient_delta @ vector / (step @ gradient_delta)
        )
    return vector


class _SparseBlock(NamedTuple):
    """A block of sparse rows in CSR layout. Each row's column indices start with the intercept column, 0."""

    labels: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray

    def sums(self, n_rows: int, weights: np.ndarray) -> np.ndarray:
        """Return this block's log loss followed by its gradient, as partial sums of a total over ``n_rows`` rows."""
        log_odds = np.add.reduceat(weights.take(self.columns), self.offsets[:-1])
        losses = _round_for_exact_sum(
            np.logaddexp(0.0, log_odds) - self.labels * log_odds,
            n_rows * (1 + np.abs(weights).sum()),
        )
        residuals = _round_for_exact_sum(sigmoid(log_odds) - self.labels, n_rows)
        return np.append(
            losses.sum(),
            np.bincount(
                self.columns, residuals.repeat(np.diff(self.offsets)), len(weights)
            ),
        )


def _blocks(rows: Iterator[Row]) -> Iterator[_SparseBlock]:
    def build_block() -> _SparseBlock:
        columns = np.concatenate(row_columns)
        downcast_columns = columns.astype(np.min_scalar_type(columns.max()))
        return _SparseBlock(
            np.array(labels),
            downcast_columns,
            lengths_to_offsets([len(indices) for indices in row_columns]),
        )

    labels, row_columns, n_bytes = [], [], 0
    for label, features in rows:
        labels.append(label)
        row_columns.append(np.append(0, np.frombuffer(features, np.int32)))
        n_bytes += len(features)
        if n_bytes >= BLOCK_BYTES:
            yield build_block()
            labels, row_columns, n_bytes = [], [], 0
    if row_columns:
        yield build_block()


def _round_for_exact_sum(terms: np.ndarray, bound: float) -> np.ndarray:
    """Round ``terms`` so that any sum of them up to ``bound`` is exact, and therefore independent of order."""
    spacing = 2 * np.spacing(float(bound))
    return np.rint(terms / spacing) * spacing
