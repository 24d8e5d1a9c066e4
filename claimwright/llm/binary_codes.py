"""Learned binary quantization of vectors, using Hamming distance to approximate inner-product ranking."""

from dataclasses import dataclass

import numpy as np

from claimwright.vocabulary import SEED

ROTATION_STEPS = 20


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes vectors as the sign bits of a learned rotation. Each code is a row of 64-bit words.

    Vectors are first lifted onto the unit sphere with an extra coordinate, which reduces maximum inner product
    search to nearest neighbour search (Neyshabur and Srebro, 2015).
    """

    max_norm: float
    center: np.ndarray
    rotation: np.ndarray

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(_lift_to_unit_sphere(vectors, self.max_norm))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(
            _lift_to_unit_sphere(
                vectors, np.linalg.norm(vectors, axis=1, keepdims=True)
            )
        )

    def _codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.center) @ self.rotation > 0, axis=1).view(
            np.uint64
        )


def fit_quantizer(sample: np.ndarray, max_norm: float, n_bits: int) -> BinaryQuantizer:
    """Fit a rotation that minimizes quantization error, using iterative quantization (Gong and Lazebnik, 2011)."""
    points = _lift_to_unit_sphere(sample, max_norm)
    center = points.mean(axis=0)
    points -= center
    principal_axes = np.linalg.eigh(points.T @ points).eigenvectors[:, -n_bits:]
    projected = points @ principal_axes
    rotation = _nearest_rotation(
        np.random.default_rng(SEED).standard_normal((principal_axes.shape[1], n_bits))
    )
    for _ in range(ROTATION_STEPS):
        rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
    return BinaryQuantizer(max_norm, center, principal_axes @ rotation)


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return sum(
        np.bitwise_count(column ^ word).astype(np.int16)
        for column, word in zip(codes.T, code)
    )


def _lift_to_unit_sphere(vectors: np.ndarray, norm: float | np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(norm, np.finfo(float).tiny ** 0.5)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
