"""The baseline risk model: ridge logistic regression on standardized features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimwright.models.additive import (
    AdditiveModel,
    RegressionSpec,
    Term,
    fit_regressions,
)
from claimwright.models.base import RiskEstimator
from claimwright.models.moments import compute_moments
from claimwright.models.passes import TrainingData
from claimwright.sources.tables import create_small_dataframe


class BaselineModel(AdditiveModel):
    """A fitted baseline model whose terms are the standardized features."""

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each feature's mean, scale and weight (log-odds per standard deviation)."""
        rows = [
            (term.feature, term.origin, 1 / term.slope, weight)
            for term, weight in zip(self.terms, self.weights)
        ]
        schema = "feature string, mean double, scale double, weight double"
        return create_small_dataframe(
            spark, [("intercept", None, None, self.intercept), *rows], schema
        )


def fit_baselines(
    train_df: DataFrame, feature_sets: Sequence[Sequence[str]], label_col: str = "label"
) -> list[BaselineModel]:
    """Fit one baseline per feature set, using the same complete rows and sharing passes over the data."""
    features = list(
        dict.fromkeys(name for feature_set in feature_sets for name in feature_set)
    )
    moments = compute_moments(train_df, [*features, label_col])
    terms = {
        name: Term(name, moments.mean[name], 1 / moments.scale(name), is_hinge=False)
        for name in features
    }
    specs = [
        RegressionSpec(tuple(terms[name] for name in names), moments.mean[label_col])
        for names in feature_sets
    ]
    with TrainingData(train_df, features, label_col) as data:
        fitted_coefficients = fit_regressions(data, specs)
    return [
        BaselineModel(names, spec.terms, coefficients)
        for names, spec, coefficients in zip(feature_sets, specs, fitted_coefficients)
    ]


class LogisticBaseline(RiskEstimator):
    """Standardizes by the training mean and population standard deviation, then fits a logistic regression."""

    def _fit(self, dataset: DataFrame) -> BaselineModel:
        return fit_baselines(
            self._usable_rows(dataset), [self.getInputCols()], self.getLabelCol()
        )[0]
