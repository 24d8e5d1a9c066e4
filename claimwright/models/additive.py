"""Logistic models whose log-odds are a weighted sum of one-feature terms: what they are and how they are fitted.

The baseline's terms are standardized features and the spline model's are hinges. Both minimize summed log loss
plus half the sum of squared weights, the intercept unpenalized.

The fit takes Newton steps, each from one distributed pass. Several features are sums of others, which leaves
MLlib's L-BFGS needing about a hundred passes where this needs ten, and any number of models share a pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import constant_array, predicted_class, probability
from claimwright.models import kernels
from claimwright.models.passes import StatisticRequest, TrainingData
from claimwright.operators.features import is_complete

MAX_ITERATIONS = 2_000

# The fit ends with a step that promises less than this fall in the objective. Because of the penalty, such a
# step moves the weights by under 0.0015, and it leaves an error of about the square of that.
CONVERGENCE_TOLERANCE = 1e-6


class Term(NamedTuple):
    """``(feature - origin) * slope``; a hinge is 0 where that would be negative."""

    feature: str
    origin: float
    slope: float
    is_hinge: bool

    @property
    def floor(self) -> float:
        return 0.0 if self.is_hinge else -math.inf

    def sql(self) -> str:
        line = f"(`{self.feature}` - {self.origin!r}D) * {self.slope!r}D"
        return f"greatest(0D, {line})" if self.is_hinge else line


class AdditiveModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model. It scores with built-in expressions and is saved, feature order included, as parameters."""

    termList = Param(
        Params._dummy(),
        "termList",
        "feature, origin, slope and hinge flag of each term",
    )
    weightList = Param(
        Params._dummy(),
        "weightList",
        "the weight of each term",
        TypeConverters.toListFloat,
    )
    bias = Param(
        Params._dummy(),
        "bias",
        "the log-odds where every term is 0",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        features: Sequence[str] = (),
        terms: Sequence[Term] = (),
        coefficients: Sequence[float] = (0,),
    ):
        super().__init__()
        intercept, *weights = coefficients
        self._set(
            inputCols=list(features),
            termList=[list(term) for term in terms],
            weightList=weights,
            bias=intercept,
        )

    @property
    def terms(self) -> list[Term]:
        return [Term(*term) for term in self.getOrDefault(self.termList)]

    @property
    def weights(self) -> list[float]:
        return self.getOrDefault(self.weightList)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.bias)

    def score(self) -> Column:
        """The probability of label 1, for rows whose input features are all finite."""
        parts = (
            f"{weight!r}D * ({term.sql()})"
            for term, weight in zip(self.terms, self.weights, strict=True)
        )
        return probability(F.expr(" + ".join([f"{self.intercept!r}D", *parts])))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn(
            "score", F.when(is_complete(self.getInputCols()), self.score())
        )
        return scored.withColumn("predicted", predicted_class(F.col("score")))


def score_with_selected_model(
    models: Sequence[AdditiveModel], choice: Column, values: Column
) -> Column:
    """The score that ``models[choice]`` gives an array of ``values`` of their common input features.

    The models are data here. Written out as expressions, many of them make a method too long for the JVM to compile.
    """
    features = models[0].getInputCols()
    terms = constant_array(
        (
            [
                {
                    "place": features.index(term.feature),
                    "weight": weight,
                    "floor": term.floor,
                    **term._asdict(),
                }
                for term, weight in zip(model.terms, model.weights, strict=True)
            ]
            for model in models
        ),
        "array<struct<place: int, weight: double, floor: double, origin: double, slope: double>>",
    )

    def add_term(total: Column, term: Column) -> Column:
        return total + term.weight * F.greatest(
            term.floor, (values[term.place] - term.origin) * term.slope
        )

    intercepts = constant_array((model.intercept for model in models), "double")
    return probability(F.aggregate(terms[choice], intercepts[choice], add_term))


@dataclass(frozen=True)
class RegressionSpec:
    """A model to fit: its terms, the fold it must not see, and roughly the share of positive labels."""

    terms: tuple[Term, ...]
    base_rate: float
    held_out_fold: int | None = None


class _NewtonSolver:
    """One regression's search for its coefficients. A step that raises the objective is halved."""

    def __init__(self, regression: RegressionSpec, features: Sequence[str]):
        terms = regression.terms
        self.held_out_fold = regression.held_out_fold
        self.statistic = partial(
            kernels.log_loss_terms,
            np.array([features.index(term.feature) for term in terms], dtype=int),
            np.array([term.origin for term in terms]),
            np.array([term.slope for term in terms]),
            np.array([term.floor for term in terms]),
        )
        rate = min(max(regression.base_rate, 1e-15), 1 - 1e-15)
        self.coefficients = np.array([math.log(rate / (1 - rate)), *[0.0] * len(terms)])
        self.penalized = np.array([0.0, *[1.0] * len(terms)])
        self.last_step = np.zeros_like(self.coefficients)
        self.objective = math.inf
        self.converged = False

    def request(self) -> StatisticRequest:
        size = len(self.coefficients)
        return StatisticRequest(
            partial(self.statistic, self.coefficients),
            1 + size + size**2,
            self.held_out_fold,
        )

    def advance(self, sums: np.ndarray) -> None:
        size = len(self.coefficients)
        objective = sums[0] + self.penalized @ self.coefficients**2 / 2
        if objective > self.objective * (1 + 1e-12):
            self.last_step = self.last_step / 2
            self.coefficients = self.coefficients - self.last_step
            return
        gradient = sums[1 : 1 + size] + self.penalized * self.coefficients
        hessian = sums[1 + size :].reshape(size, size) + np.diag(self.penalized)
        # Hinges in dollars and hinges on flags differ by many orders of magnitude; equal scales keep the solve sound.
        scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
        self.last_step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        self.coefficients = self.coefficients + self.last_step
        self.objective = objective
        self.converged = -gradient @ self.last_step / 2 < CONVERGENCE_TOLERANCE


def fit_regressions(
    data: TrainingData, regressions: Sequence[RegressionSpec]
) -> list[list[float]]:
    """Each regression's intercept and weights. All are fitted in the same passes, and equal ones only once."""
    searches = {
        regression: _NewtonSolver(regression, data.features)
        for regression in regressions
    }
    for _ in range(MAX_ITERATIONS):
        running = [search for search in searches.values() if not search.converged]
        if not running:
            return [
                searches[regression].coefficients.tolist() for regression in regressions
            ]
        for search, sums in zip(
            running, data.sum([search.request() for search in running])
        ):
            search.advance(sums)
    raise RuntimeError(
        f"logistic regression did not converge in {MAX_ITERATIONS} iterations"
    )
