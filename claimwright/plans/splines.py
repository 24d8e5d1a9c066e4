"""Jobs that fit, inspect, tune and deploy the MARS spline model. Members with a missing feature are excluded."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models import mars, tuning
from claimwright.models.hinge_search import (
    MAX_TERMS,
    GCV_PENALTY,
    HingeSpace,
    run_forward_pass,
    select_lowest_gcv,
    run_pruning_pass,
)
from claimwright.models.knots import N_LEVELS
from claimwright.models.passes import TrainingData
from claimwright.models.storage import save_model
from claimwright.operators.splits import with_folds
from claimwright.plans.catalog import job
from claimwright.plans.features import build_modeling_table
from claimwright.plans.scoring import saved_model_scores
from claimwright.plans.training import train_and_score
from claimwright.sources.tables import table_path, write_table
from claimwright.sources.workspace import resolve_output_folder
from claimwright.vocabulary import SEED


def _build_hinge_space(
    spark: SparkSession, data_dir: str, levels: Levels
) -> HingeSpace:
    return mars.compute_hinge_space(
        TrainingData(build_modeling_table(spark, data_dir, levels), levels.features)
    )


@job
def mars_forward(
    spark: SparkSession,
    data_dir: str,
    max_terms: int = MAX_TERMS,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Run the MARS forward pass and report the squared error after each mirrored hinge pair is added."""
    return mars.build_forward_table(
        spark, run_forward_pass(_build_hinge_space(spark, data_dir, levels), max_terms)
    )


@job
def mars_prune(
    spark: SparkSession,
    data_dir: str,
    max_terms: int = MAX_TERMS,
    penalty: float = GCV_PENALTY,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Run the MARS pruning pass and flag the model size selected by generalized cross-validation (GCV)."""
    space = _build_hinge_space(spark, data_dir, levels)
    return mars.build_prune_table(
        spark, run_pruning_pass(space, run_forward_pass(space, max_terms), penalty)
    )


@job
def mars_risk_thresholds(
    spark: SparkSession,
    data_dir: str,
    max_terms: int = MAX_TERMS,
    penalty: float = GCV_PENALTY,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Report the pruned model's hinges as readable risk thresholds for actuaries."""
    space = _build_hinge_space(spark, data_dir, levels)
    best_model = select_lowest_gcv(
        run_pruning_pass(space, run_forward_pass(space, max_terms), penalty)
    )
    return mars.build_threshold_table(spark, best_model.hinges, levels.features)


@job
def mars_classifier(
    spark: SparkSession,
    data_dir: str,
    max_terms: int = MAX_TERMS,
    n_levels: int = N_LEVELS,
    penalty: float = GCV_PENALTY,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Fit the spline model, including knots and hinges, on the training set, then score the training and test sets."""
    estimator = mars.MarsClassifier(
        inputCols=levels.features, maxTerms=max_terms, levels=n_levels, penalty=penalty
    )
    return train_and_score(build_modeling_table(spark, data_dir, levels), estimator)


@job
def mars_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = tuning.N_FOLDS,
    seed: int = SEED,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Tune the maximum number of terms and the pruning penalty by cross-validation.

    Writes each member's fold and out-of-fold scores to ``held_out_scores.parquet`` and computes the result from it.
    """
    members = with_folds(build_modeling_table(spark, data_dir, levels), n_folds, seed)
    scores = tuning.held_out_scores(
        members,
        tuning.fit_fold_models(members, levels.features, n_folds, tuning.PARAM_GRID),
    )
    saved_scores = write_table(
        scores, table_path(resolve_output_folder(spark, out_dir), "held_out_scores")
    )
    return tuning.evaluate_param_grid(saved_scores, n_folds, tuning.PARAM_GRID)


@job
def next_year_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Fit the spline model on all members, save it, and score year-3 risk from year-2 claims with the saved model."""
    folder = resolve_output_folder(spark, out_dir)
    model_dir = f"{folder}/spline_model"
    model = mars.MarsClassifier(inputCols=levels.features).fit(
        build_modeling_table(spark, data_dir, levels)
    )
    save_model(spark, model, model_dir)
    scores = saved_model_scores(spark, data_dir, model_dir, next_year=True)
    return write_table(
        scores.select("member_id", "score"), table_path(folder, "next_year_risk_scores")
    )
