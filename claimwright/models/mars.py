"""The recommended risk model: additive adaptive regression splines (MARS) with a logistic output.

The model is a short list of hinge functions, each a threshold on one feature, so an actuary can interpret it.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession

from claimwright.levels import display_name
from claimwright.models.additive import (
    AdditiveModel,
    RegressionSpec,
    Term,
    fit_regressions,
)
from claimwright.models.base import RiskEstimator
from claimwright.models.hinge_search import (
    MAX_TERMS,
    GCV_PENALTY,
    ForwardStep,
    Hinge,
    HingeSpace,
    PruneStep,
    run_forward_pass,
    select_lowest_gcv,
    compute_hinge_spaces,
    run_pruning_pass,
)
from claimwright.models.knots import N_LEVELS, find_candidate_knots
from claimwright.models.passes import TrainingData
from claimwright.sources.tables import create_small_dataframe


def hinge_terms(hinges: Sequence[Hinge]) -> tuple[Term, ...]:
    """Convert hinges to unscaled logistic regression terms."""
    return tuple(
        Term(hinge.feature, hinge.knot, float(hinge.direction), is_hinge=True)
        for hinge in hinges
    )


def format_hinge(hinge: Hinge, features: Sequence[str]) -> str:
    """Format a hinge for reports, e.g. ``age: h(x0 - 52)``, with the knot rounded to three significant digits."""
    operands = [f"x{features.index(hinge.feature)}", format(hinge.knot, "z.3g")]
    return (
        f"{display_name(hinge.feature)}: h({' - '.join(operands[:: hinge.direction])})"
    )


class MarsModel(AdditiveModel):
    """A fitted MARS model. Inspect it with ``hinges``, ``gcv`` and ``describe``."""

    gcvScore = Param(
        Params._dummy(),
        "gcvScore",
        "the GCV of the kept hinges",
        TypeConverters.toFloat,
    )

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        best_step: PruneStep,
        coefficients: Sequence[float],
    ) -> Self:
        return cls(features, hinge_terms(best_step.hinges), coefficients)._set(
            gcvScore=best_step.gcv
        )

    @property
    def hinges(self) -> list[Hinge]:
        """The hinges retained after pruning, in the order they were added."""
        return [
            Hinge(term.feature, term.origin, int(term.slope)) for term in self.terms
        ]

    @property
    def gcv(self) -> float:
        return self.getOrDefault(self.gcvScore)

    def describe(self) -> list[str]:
        return [format_hinge(hinge, self.getInputCols()) for hinge in self.hinges]


class MarsClassifier(RiskEstimator):
    """Selects hinges by least squares on the 0/1 label, then fits a logistic regression on the unscaled hinges."""

    maxTerms = Param(
        Params._dummy(),
        "maxTerms",
        "the most hinges to grow before pruning",
        TypeConverters.toInt,
    )
    levels = Param(
        Params._dummy(),
        "levels",
        "quantile levels tried as knots per feature",
        TypeConverters.toInt,
    )
    penalty = Param(
        Params._dummy(),
        "penalty",
        "degrees of freedom that GCV charges a knot",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(maxTerms=MAX_TERMS, levels=N_LEVELS, penalty=GCV_PENALTY)

    def _fit(self, dataset: DataFrame) -> MarsModel:
        train_df = self._usable_rows(dataset)
        features = self.getInputCols()
        with TrainingData(train_df, features, self.getLabelCol()) as data:
            space = compute_hinge_space(data, self.getOrDefault(self.levels))
            forward_steps = run_forward_pass(space, self.getOrDefault(self.maxTerms))
            best_step = select_lowest_gcv(
                run_pruning_pass(space, forward_steps, self.getOrDefault(self.penalty))
            )
            [coefficients] = fit_regressions(
                data, [RegressionSpec(hinge_terms(best_step.hinges), space.base_rate)]
            )
        return MarsModel.of(features, best_step, coefficients)


def compute_hinge_space(data: TrainingData, n_levels: int = N_LEVELS) -> HingeSpace:
    """Find the candidate knots of a training set and compute the statistics for all candidate hinges."""
    return compute_hinge_spaces(
        data, {None: find_candidate_knots(data.frame, data.features, n_levels)}
    )[None]


def build_forward_table(spark: SparkSession, steps: list[ForwardStep]) -> DataFrame:
    """Return one row per forward pass step, starting with the intercept-only model."""
    rows = ((step_index, *step) for step_index, step in enumerate(steps))
    return create_small_dataframe(
        spark, rows, "step int, feature string, knot double, sse double"
    )


def build_prune_table(spark: SparkSession, steps: list[PruneStep]) -> DataFrame:
    """Return one row per model size with the hinge dropped at that step. ``chosen`` flags the lowest GCV."""
    best_step = select_lowest_gcv(steps)
    null_hinge = (None, None, None)
    return create_small_dataframe(
        spark,
        (
            (
                len(step.hinges),
                *(step.dropped or null_hinge),
                step.sse,
                step.gcv,
                step is best_step,
            )
            for step in steps
        ),
        "n_hinges int, dropped_feature string, dropped_knot double, dropped_direction int, "
        "sse double, gcv double, chosen boolean",
    )


def build_threshold_table(
    spark: SparkSession, hinges: Sequence[Hinge], features: Sequence[str]
) -> DataFrame:
    """Return one row per hinge, with its exact knot and formatted description."""
    rows = (
        (position, features.index(hinge.feature), *hinge, format_hinge(hinge, features))
        for position, hinge in enumerate(hinges, start=1)
    )
    return create_small_dataframe(
        spark,
        rows,
        "position int, feature_index int, feature string, knot double, direction int, wording string",
    )
