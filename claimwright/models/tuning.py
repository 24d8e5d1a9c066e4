"""Cross-validation of the MARS model's maximum hinge count and pruning penalty.

Each fold's knots, hinges and weights are fitted on the other folds only. All folds and parameter combinations share
their passes over the data, so the full grid search takes about as many passes as fitting one model.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import constant_array, double_array
from claimwright.models.additive import (
    RegressionSpec,
    score_with_selected_model,
    fit_regressions,
)
from claimwright.models.hinge_search import (
    run_forward_pass,
    select_lowest_gcv,
    compute_hinge_spaces,
    run_pruning_pass,
)
from claimwright.models.knots import find_knots_by_fold
from claimwright.models.mars import MarsModel, hinge_terms
from claimwright.models.passes import TrainingData
from claimwright.operators.evaluation import compute_ranking_metrics
from claimwright.operators.ordering import rank_members
from claimwright.sources.tables import create_small_dataframe


class Hyperparameters(NamedTuple):
    """One parameter combination in the grid: the maximum number of hinges and the pruning penalty."""

    max_terms: int
    penalty: int


N_FOLDS = 5
PARAM_GRID = tuple(Hyperparameters(*values) for values in product((12, 24), (2, 3)))


def fit_fold_models(
    folds_df: DataFrame,
    features: Sequence[str],
    n_folds: int,
    param_grid: Sequence[Hyperparameters],
) -> dict[tuple[int, Hyperparameters], MarsModel]:
    """Fit one model per held-out ``fold`` and parameter combination."""
    folds = range(1, n_folds + 1)
    with TrainingData(folds_df, features, fold="fold") as data:
        spaces = compute_hinge_spaces(
            data, find_knots_by_fold(folds_df, features, folds)
        )
        pruned = {
            (fold, params): select_lowest_gcv(
                run_pruning_pass(
                    space, run_forward_pass(space, params.max_terms), params.penalty
                )
            )
            for (fold, space), params in product(spaces.items(), param_grid)
        }
        regressions = [
            RegressionSpec(hinge_terms(step.hinges), spaces[fold].base_rate, fold)
            for (fold, _), step in pruned.items()
        ]
        fits = fit_regressions(data, regressions)
    return {
        key: MarsModel.of(features, step, coefficients)
        for (key, step), coefficients in zip(pruned.items(), fits)
    }


def held_out_scores(
    folds_df: DataFrame, models: dict[tuple[int, Hyperparameters], MarsModel]
) -> DataFrame:
    """Return each member's out-of-fold score for each parameter combination."""
    models_by_fold = defaultdict(list)
    for model_no, (fold, params) in enumerate(models):
        models_by_fold[fold].append({"model_no": model_no, **params._asdict()})
    fold_lookup = constant_array(
        (models_by_fold[fold] for fold in sorted(models_by_fold)),
        "array<struct<model_no: int, max_terms: int, penalty: int>>",
    )
    fitted_models = list(models.values())
    return (
        folds_df.select(
            "member_id",
            "fold",
            "label",
            double_array(fitted_models[0].getInputCols()).alias("values"),
        )
        .select("*", F.inline(F.element_at(fold_lookup, F.col("fold"))))
        .withColumn(
            "score",
            score_with_selected_model(
                fitted_models, F.col("model_no"), F.col("values")
            ),
        )
        .drop("model_no", "values")
    )


def evaluate_param_grid(
    scores: DataFrame, n_folds: int, param_grid: Sequence[Hyperparameters]
) -> DataFrame:
    """Return one row per parameter combination with its held-out ROC-AUCs. Ties for ``best`` go to the simplest.

    A fold that is missing a class has no ROC-AUC and is excluded from the mean.
    """
    group_cols = ["max_terms", "penalty", "fold"]
    aucs = {params: [None] * n_folds for params in param_grid}
    n_members = dict.fromkeys(param_grid, 0)
    for row in compute_ranking_metrics(
        rank_members(scores, group_cols), group_cols
    ).collect():
        aucs[row.max_terms, row.penalty][row.fold - 1] = row.roc_auc
        n_members[row.max_terms, row.penalty] += row.n_members

    def mean_auc(params: Hyperparameters) -> float | None:
        valid_aucs = [auc for auc in aucs[params] if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None

    best_params = max(
        param_grid,
        key=lambda params: (mean_auc(params) or 0, -params.max_terms, params.penalty),
    )
    return create_small_dataframe(
        scores.sparkSession,
        (
            (
                *params,
                n_members[params],
                aucs[params],
                mean_auc(params),
                params == best_params,
            )
            for params in param_grid
        ),
        "max_terms int, penalty int, n_members bigint, fold_aucs array<double>, mean_auc double, best boolean",
    )
