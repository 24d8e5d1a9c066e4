"""Jobs that score the roster with existing models, without refitting. Features use a single plan year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models import scorecards
from claimwright.models.storage import load_model
from claimwright.operators.evaluation import (
    compute_calibration_bins,
    join_scored_members,
)
from claimwright.operators.features import next_year_features, unlabeled_features
from claimwright.operators.outcomes import (
    TARGET,
    with_high_cost_label,
    with_yearly_cents,
)
from claimwright.operators.targeting import BACKTEST_PERMILLES, BUDGET_SHARE, backtest
from claimwright.plans.catalog import job
from claimwright.plans.features import member_features
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import (
    read_scores,
    read_table,
    read_tables,
    table_path,
    write_table,
)
from claimwright.sources.workspace import resolve_output_folder
from claimwright.streaming.outreach import OutreachLists
from claimwright.vocabulary import PLAN_YEARS


@job
def hinge_basis(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Expand every member's features into the hinge values of each stored model."""
    *inputs, terms = read_tables(spark, data_dir, *CORE_TABLES, "hinge_terms")
    return scorecards.hinge_values(
        unlabeled_features(*inputs, levels=levels), terms, levels.features
    )


@job
def stored_model_scores(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Score the whole roster with each stored model, returning the probability and predicted class."""
    *inputs, terms = read_tables(spark, data_dir, *CORE_TABLES, "hinge_terms")
    return scorecards.apply_scorecards(
        unlabeled_features(*inputs, levels=levels), terms, names=levels.features
    )


@job
def stored_model_reasons(
    spark: SparkSession,
    data_dir: str,
    n_reasons: int = scorecards.N_REASONS,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Return the features with the largest log-odds contributions per stored model and flagged member.

    Covers only members predicted to be high-cost, to guide outreach conversations.
    """
    *inputs, terms = read_tables(spark, data_dir, *CORE_TABLES, "hinge_terms")
    return scorecards.top_reasons(
        unlabeled_features(*inputs, levels=levels), terms, n_reasons, levels.features
    )


@job
def stored_model_calibration(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Measure each stored model's calibration across ten bins of predicted risk."""
    members = member_features(spark, data_dir, levels=levels).withColumn(
        "label", F.col(TARGET)
    )
    terms = read_table(spark, data_dir, "hinge_terms")
    scores = scorecards.apply_scorecards(
        members, terms, ["member_id", "label"], levels.features
    )
    return compute_calibration_bins(scores.filter(F.col("score").isNotNull()))


@job
def stored_model_backtest(
    spark: SparkSession,
    data_dir: str,
    scores: str | None = None,
    permilles: Sequence[int] = BACKTEST_PERMILLES,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Backtest each model's outreach list against a prior-year cost ranking at each per-mille budget.

    ``scores`` is the path to a Parquet table of scores. If omitted, the roster is scored with the stored models.
    """
    members, claims = read_tables(spark, data_dir, "members", "claims")
    costs = with_high_cost_label(
        with_yearly_cents(members.select("member_id"), claims, *PLAN_YEARS)
    )
    scores_df = (
        read_scores(spark, data_dir, scores)
        if scores
        else stored_model_scores(spark, data_dir, levels)
    )
    return backtest(join_scored_members(scores_df, costs), permilles)


@job
def outreach_list_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_share: float = BUDGET_SHARE,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Incrementally refresh stored scores from late claims and roster updates, and report outreach list changes.

    The first run on a folder stores the initial scores and ranks. Each run then applies ``late_claims`` and
    ``member_updates`` as one batch, rescoring only the affected members; replaying earlier data is a no-op. Writes
    ``first_lists``, ``refreshed_lists`` and ``list_movements``, and returns ``list_movements``.
    """
    folder = resolve_output_folder(spark, out_dir)
    lists = OutreachLists(
        *read_tables(spark, data_dir, "claims", "sdoh", "hinge_terms"),
        f"{folder}/state",
        levels,
    )
    lists.start(read_table(spark, data_dir, "members"))
    lists.deliver(*read_tables(spark, data_dir, "late_claims", "member_updates"))
    movements = write_table(
        lists.movements(budget_share), table_path(folder, "list_movements")
    )
    for version in ("first", "refreshed"):
        ranked = movements.selectExpr(
            "model", "member_id", f"{version}_rank AS rank", f"{version}_score AS score"
        )
        write_table(
            ranked.dropna(subset=["rank"]).orderBy("model", "rank"),
            table_path(folder, f"{version}_lists"),
        )
    return movements


@job
def saved_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str, next_year: bool = False
) -> DataFrame:
    """Score the whole roster with a model saved by a training job, returning null where a feature is missing.

    Features are built for the plans and categories that the model was fitted with. With ``next_year``, the feature
    window shifts forward one year, so that year-2 claims predict year 3.
    """
    model = load_model(spark, model_dir)
    levels = Levels.of_features(model.getInputCols())
    build_features = next_year_features if next_year else unlabeled_features
    features = build_features(
        *read_tables(spark, data_dir, *CORE_TABLES), levels=levels
    )
    return model.transform(features).select("member_id", "score", "predicted")
