"""NumPy kernels that run on executors and compute per-block statistics that can be merged across blocks.

This module has no imports from the rest of the package and is pickled by value, so executors do not need
the package installed.
"""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Statistic = Callable[[np.ndarray], np.ndarray]
Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pickled_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each non-empty batch of ``array<double>`` rows as one pickled matrix."""
    for batch in batches:
        if batch.num_rows:
            matrix = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"block": [pickle.dumps(matrix)]})


def sum_parts(add: Combiner, parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce a partition's statistics with ``add``. Yield nothing for an empty partition."""
    total = None
    for part in parts:
        total = part if total is None else add(total, part)
    if total is not None:
        yield total.ravel()


def centered_products(means: np.ndarray, block: np.ndarray) -> np.ndarray:
    centered = block - means
    return centered.T @ centered


def per_training_set(
    parts: list[tuple[int | None, Callable]], block: np.ndarray
) -> np.ndarray:
    """Compute and concatenate statistics of (features, labels), excluding each one's held-out fold, if any."""
    features = block[:, :-2]
    labels = block[:, -2]
    folds = block[:, -1]
    training_sets = {
        fold: (
            (features, labels)
            if fold is None
            else (features[folds != fold], labels[folds != fold])
        )
        for fold in {fold for fold, _ in parts}
    }
    return np.concatenate(
        [statistic(*training_sets[fold]).ravel() for fold, statistic in parts]
    )


def ramp_factor(
    columns: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the R factor of the intercept, ramp and label columns. A ramp is a feature clipped to an interval."""
    ramps = np.clip(features[:, columns], starts, ends) - np.where(
        np.isfinite(starts), starts, ends
    )
    return triangular_factor(np.column_stack([np.ones(len(labels)), ramps, labels]))


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Return R from a QR decomposition, padded to square. It preserves column inner products without forming them."""
    r_factor = np.linalg.qr(matrix, mode="r")
    return np.pad(r_factor, [(0, matrix.shape[1] - len(r_factor)), (0, 0)])


def add_factors(widths: list[int], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the concatenated R factors of two blocks into the R factors of their combined rows."""
    offsets = np.cumsum(np.square(widths))[:-1]
    stacked = map(
        np.concatenate, zip(np.split(first, offsets), np.split(second, offsets))
    )
    return np.concatenate(
        [
            triangular_factor(rows.reshape(-1, width)).ravel()
            for rows, width in zip(stacked, widths)
        ]
    )


def log_loss_terms(
    columns: np.ndarray,
    origins: np.ndarray,
    slopes: np.ndarray,
    floors: np.ndarray,
    coefficients: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the total log loss, gradient and Hessian as one flat array. The first coefficient is the intercept."""
    design = np.column_stack(
        [
            np.ones(len(labels)),
            np.maximum((features[:, columns] - origins) * slopes, floors),
        ]
    )
    log_odds = design @ coefficients
    loss_if_positive = np.logaddexp(0.0, -log_odds)
    loss_if_negative = np.logaddexp(0.0, log_odds)
    loss = np.where(labels == 1, loss_if_positive, loss_if_negative).sum()
    gradient = (np.exp(-loss_if_positive) - labels) @ design
    weighted_design = (
        design * np.exp(-0.5 * (loss_if_positive + loss_if_negative))[:, None]
    )
    return np.concatenate(
        [[loss], gradient, (weighted_design.T @ weighted_design).ravel()]
    )
