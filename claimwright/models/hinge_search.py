"""Hinge selection for an additive spline model (Friedman, Annals of Statistics 19, 1991).

The search compares thousands of least-squares fits using a single distributed pass. Each feature is decomposed
into ramps (the feature clipped to the interval between adjacent knots), so every hinge is a constant plus or
minus a sum of ramps. The pass reduces all ramps and the label to the R factor of their QR decomposition. This
gives a low-dimensional vector for each hinge and the label that preserves the inner products of the original
centered columns. A Gram matrix would also work, but loses twice as many digits of precision to an outlier.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from claimwright.models import kernels
from claimwright.models.knots import Knots
from claimwright.models.passes import StatisticRequest, TrainingData

MAX_TERMS = 24
GCV_PENALTY = 3.0

# A hinge pair is added only if the ratio of new to previous error is below this threshold.
REQUIRED_ERROR_RATIO = 0.9999

# Different hinges often span the same space. Errors within this relative tolerance tie, and the first is selected.
TIE_TOLERANCE = 1e-9

# Relative sums of squares below this are rounding noise.
NOISE_TOLERANCE = 1e-24

# The R factor for this many ramps uses 32 MB per task.
MAX_RAMPS = 2_000


class Hinge(NamedTuple):
    """``max(0, (feature - knot) * direction)``, with direction 1 or -1."""

    feature: str
    knot: float
    direction: int


class ForwardStep(NamedTuple):
    """The knot of the added hinge pair (``None`` for the intercept-only model) and the resulting SSE."""

    feature: str | None
    knot: float | None
    sse: float


class PruneStep(NamedTuple):
    """The remaining hinges, the dropped hinge (``None`` for the full model) and the resulting SSE and GCV."""

    hinges: tuple[Hinge, ...]
    dropped: Hinge | None
    sse: float
    gcv: float


@dataclass(frozen=True)
class HingeSpace:
    """Sufficient statistics for least squares on a training set. Hinge vectors have norm 1, or 0 if constant."""

    n_rows: int
    base_rate: float
    label: np.ndarray
    vectors: dict[Hinge, np.ndarray]

    def matrix(self, hinges: list[Hinge]) -> np.ndarray:
        return (
            np.array([self.vectors[hinge] for hinge in hinges])
            .reshape(len(hinges), len(self.label))
            .T
        )

    def squared_error(self, residuals: np.ndarray) -> np.ndarray:
        errors = (residuals**2).sum(axis=0)
        return np.where(
            errors > NOISE_TOLERANCE * (self.label @ self.label), errors, 0.0
        )


def compute_hinge_spaces(
    data: TrainingData, knots_by_fold: dict[int | None, Knots]
) -> dict[int | None, HingeSpace]:
    """Compute a hinge space per held-out fold in a single pass. A fold of ``None`` uses all rows."""
    requests = []
    for fold, knots in knots_by_fold.items():
        ramps = [
            (data.features.index(feature), start, end)
            for feature, values in knots.items()
            if values
            for start, end in pairwise([-math.inf, *values, math.inf])
        ]
        if len(ramps) > MAX_RAMPS:
            raise ValueError(
                f"{len(ramps)} stretches between knots exceed {MAX_RAMPS}; use fewer features or levels"
            )
        columns, starts, ends = np.array(ramps).reshape(-1, 3).T
        statistic = partial(kernels.ramp_factor, columns.astype(int), starts, ends)
        requests.append(StatisticRequest(statistic, (len(ramps) + 2) ** 2, fold))
    widths = [math.isqrt(request.size) for request in requests]
    r_factors = data.sum(requests, partial(kernels.add_factors, widths))
    return {
        fold: _build_hinge_space(knots, r_factor.reshape(width, width))
        for (fold, knots), r_factor, width in zip(
            knots_by_fold.items(), r_factors, widths
        )
    }


def _build_hinge_space(knots: Knots, r_factor: np.ndarray) -> HingeSpace:
    """Build a hinge space from an R factor. Dropping the first (intercept) row centers the other columns."""
    n_rows = round(r_factor[0, 0] ** 2)
    n_positives = round(r_factor[0, 0] * r_factor[0, -1])
    centered_factor = r_factor[1:, 1:]
    label = (
        centered_factor[:, -1]
        if 0 < n_positives < n_rows
        else np.zeros(len(centered_factor))
    )
    vectors, offset = {}, 0
    for feature, values in knots.items():
        if values:
            ramps = centered_factor[:, offset : offset + len(values) + 1]
            offset += len(values) + 1
            for n_ramps_below, knot in enumerate(values, start=1):
                vectors[Hinge(feature, knot, 1)] = _normalize_columns(
                    ramps[:, n_ramps_below:].sum(axis=1), noise=0
                )
                vectors[Hinge(feature, knot, -1)] = _normalize_columns(
                    -ramps[:, :n_ramps_below].sum(axis=1), noise=0
                )
    return HingeSpace(n_rows, n_positives / max(n_rows, 1), label, vectors)


def _normalize_columns(
    columns: np.ndarray, noise: float = NOISE_TOLERANCE
) -> np.ndarray:
    """Scale columns to unit norm, zeroing those whose squared norm is at most ``noise``."""
    squared_norms = (columns**2).sum(axis=0)
    return columns / np.sqrt(np.where(squared_norms > noise, squared_norms, math.inf))


def _orthogonalize(columns: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Subtract each column's projection onto the matching unit direction. Single-column inputs are broadcast."""
    return columns - directions * (columns * directions).sum(axis=0)


def _argmin_with_tolerance(values) -> int:
    return int(np.argmax(np.asarray(values) <= min(values) * (1 + TIE_TOLERANCE)))


def run_forward_pass(
    space: HingeSpace, max_terms: int = MAX_TERMS
) -> list[ForwardStep]:
    """Greedily add mirrored hinge pairs while the error improves. An odd ``max_terms`` is rounded up to even.

    Candidates are kept orthogonal to the current model, so one projection gives every candidate's refitted error.
    A pair already in the model cannot reduce the error further, so it is never selected twice.
    """
    candidates = [hinge for hinge in space.vectors if hinge.direction == 1]
    right_hinges = space.matrix(candidates)
    left_hinges = space.matrix([hinge._replace(direction=-1) for hinge in candidates])
    residual = space.label[:, None]
    steps = [ForwardStep(None, None, float(space.squared_error(space.label)))]
    for _ in range(min(len(candidates), math.ceil(max_terms / 2))):
        # Pivot on the hinge with the larger norm so rounding error in the other is not mistaken for a new direction.
        right_first = (right_hinges**2).sum(axis=0) >= (left_hinges**2).sum(axis=0)
        first_basis = _normalize_columns(
            np.where(right_first, right_hinges, left_hinges)
        )
        second_basis = _normalize_columns(
            _orthogonalize(
                np.where(right_first, left_hinges, right_hinges), first_basis
            )
        )
        residuals = _orthogonalize(_orthogonalize(residual, first_basis), second_basis)
        errors = space.squared_error(residuals)
        best = _argmin_with_tolerance(errors)
        if errors[best] >= REQUIRED_ERROR_RATIO * steps[-1].sse:
            break
        steps.append(
            ForwardStep(
                candidates[best].feature, candidates[best].knot, float(errors[best])
            )
        )
        residual = residuals[:, [best]]
        for direction in (first_basis[:, [best]], second_basis[:, [best]]):
            right_hinges = _orthogonalize(right_hinges, direction)
            left_hinges = _orthogonalize(left_hinges, direction)
    return steps


def generalized_cv(sse: float, n_rows: int, n_hinges: int, penalty: float) -> float:
    """Return the GCV score: MSE penalized for the degrees of freedom used by hinges and knot selection."""
    residual_dof = n_rows - (1 + n_hinges * (1 + penalty / 2))
    return sse * n_rows / residual_dof**2 if residual_dof else math.inf


def run_pruning_pass(
    space: HingeSpace, steps: list[ForwardStep], penalty: float = GCV_PENALTY
) -> list[PruneStep]:
    """Run backward elimination until no hinges remain, choosing the removal that minimizes GCV at each step."""

    def evaluate(hinges: tuple[Hinge, ...], dropped: Hinge | None = None) -> PruneStep:
        remaining = tuple(hinge for hinge in hinges if hinge != dropped)
        basis, singular_values, _ = np.linalg.svd(
            space.matrix(remaining), full_matrices=False
        )
        basis = basis[:, singular_values**2 > NOISE_TOLERANCE]
        sse = float(space.squared_error(space.label - basis @ (space.label @ basis)))
        return PruneStep(
            remaining,
            dropped,
            sse,
            generalized_cv(sse, space.n_rows, len(remaining), penalty),
        )

    path = [
        evaluate(
            tuple(
                Hinge(step.feature, step.knot, direction)
                for step in steps[1:]
                for direction in (1, -1)
            )
        )
    ]
    while hinges := path[-1].hinges:
        candidates = [evaluate(hinges, dropped) for dropped in hinges]
        path.append(
            candidates[
                _argmin_with_tolerance([candidate.gcv for candidate in candidates])
            ]
        )
    return path


def select_lowest_gcv(path: list[PruneStep]) -> PruneStep:
    """Return the pruning step with the lowest GCV, preferring the larger model on ties."""
    return min(path, key=lambda step: step.gcv)
