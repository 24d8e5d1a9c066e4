"""Low-cost approximate metrics for monitoring, each with a documented error bound."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models.knots import N_LEVELS, grid_levels
from claimwright.operators import sketches
from claimwright.operators.features import is_complete, unlabeled_features
from claimwright.plans.catalog import job
from claimwright.plans.evaluation import load_labeled_scores
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import read_table, read_tables


@job
def approx_cost_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's high-cost threshold, overall and per plan, with a rank error of at most 0.001."""
    return sketches.estimate_thresholds(
        *read_tables(spark, data_dir, "members", "claims")
    )


@job
def approx_knot_grid(
    spark: SparkSession,
    data_dir: str,
    n_levels: int = N_LEVELS,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Estimate candidate knots for all features in one pass, with a rank error of at most 0.002."""
    features = unlabeled_features(
        *read_tables(spark, data_dir, *CORE_TABLES), levels=levels
    )
    return sketches.estimate_knots(
        features.filter(is_complete(levels.features)),
        levels.features,
        grid_levels(n_levels),
    )


@job
def approx_score_metrics(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.002, and its top-5% cutoff, without ranking every member."""
    return sketches.estimate_score_metrics(load_labeled_scores(spark, data_dir, scores))


@job
def approx_distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claimants per service category, by week and by year, with about 1% relative error."""
    return sketches.estimate_distinct_claimants(read_table(spark, data_dir, "claims"))
