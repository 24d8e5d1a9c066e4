"""Jobs that evaluate model scores against the year-2 high-cost label.

Each model is evaluated on the roster members for which it has a finite score. Ties are broken by ascending member ID.
``scores`` is the path to a Parquet table of scores and defaults to ``external_scores`` in the data directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.members import is_new_enrollee
from claimwright.operators import evaluation, uncertainty
from claimwright.operators.ordering import rank_members
from claimwright.operators.outcomes import OUTCOME_CENTS, TARGET, label_members
from claimwright.plans.catalog import job
from claimwright.sources.tables import read_scores, read_tables


def load_labeled_scores(
    spark: SparkSession, data_dir: str, scores: str | None, *extra_columns: str
) -> DataFrame:
    """Load the model, member, score and label, plus any roster or outcome columns named in ``extra_columns``."""
    members, claims = read_tables(spark, data_dir, "members", "claims")
    roster = members.select(
        "member_id", *(name for name in extra_columns if name in members.columns)
    )
    labels = label_members(roster, claims).select(
        "member_id", F.col(TARGET).alias("label"), *extra_columns
    )
    return evaluation.join_scored_members(read_scores(spark, data_dir, scores), labels)


def load_ranked_scores(
    spark: SparkSession, data_dir: str, scores: str | None, *extra_columns: str
) -> DataFrame:
    """Return the output of ``load_labeled_scores`` with each member's ``rank`` within the model's ``population``."""
    return rank_members(
        load_labeled_scores(spark, data_dir, scores, *extra_columns),
        evaluation.BY_MODEL,
    )


@job
def roc_auc(spark: SparkSession, data_dir: str, scores: str | None = None) -> DataFrame:
    """Compute each model's exact ROC-AUC for the high-cost label."""
    return evaluation.compute_roc_auc(
        evaluation.score_steps(load_labeled_scores(spark, data_dir, scores))
    )


@job
def average_precision(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Compute each model's exact average precision for the rare high-cost class."""
    return evaluation.compute_average_precision(
        evaluation.score_steps(load_labeled_scores(spark, data_dir, scores))
    )


@job
def roc_curve(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Build each model's ROC curve as a table, without redundant points."""
    return evaluation.compute_roc_curve(
        evaluation.score_steps(load_labeled_scores(spark, data_dir, scores))
    )


@job
def lift_and_capture(
    spark: SparkSession,
    data_dir: str,
    scores: str | None = None,
    budgets: Sequence[int] = evaluation.REPORT_BUDGETS,
) -> DataFrame:
    """Report each model's lift and high-cost capture rate at budgets given in percent."""
    return evaluation.compute_lift_and_capture(
        load_ranked_scores(spark, data_dir, scores), sorted(set(budgets))
    )


@job
def gain_curve(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Build each model's gain curve: the high-cost capture rate at 25 budgets, compared with random targeting."""
    return evaluation.compute_gain_curve(load_ranked_scores(spark, data_dir, scores))


@job
def score_deciles(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Group each model's members into risk deciles and compare mean score with observed outcomes."""
    return evaluation.decile_outcomes(
        load_ranked_scores(spark, data_dir, scores, OUTCOME_CENTS)
    )


@job
def segment_score_metrics(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Compute each model's ranking metrics by plan type and new-enrollee status."""
    group_keys = ["model", "plan_type", "thin_history"]
    scored = load_labeled_scores(
        spark, data_dir, scores, "plan_type", "months_enrolled_y1"
    )
    ranked = rank_members(
        scored.withColumn("thin_history", is_new_enrollee()).drop("months_enrolled_y1"),
        group_keys,
    )
    return evaluation.compute_ranking_metrics(ranked, group_keys, budgets=[20]).drop(
        "negatives"
    )


@job
def auc_difference_uncertainty(
    spark: SparkSession, data_dir: str, scores: str | None = None
) -> DataFrame:
    """Compare ROC-AUC for each model pair on the members scored by both, with the standard error of the difference."""
    return uncertainty.paired_auc_standard_errors(
        load_labeled_scores(spark, data_dir, scores)
    )
