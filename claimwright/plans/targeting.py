"""Jobs that build outreach lists from model scores and analyze the targeted members.

``scores`` is the path to a Parquet table of scores. It defaults to ``external_scores`` in the data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.members import condition_count
from claimwright.operators import targeting
from claimwright.operators.evaluation import BY_MODEL, join_scored_members
from claimwright.operators.ordering import rank_members
from claimwright.operators.targeting import BUDGET_SHARE
from claimwright.plans.catalog import job
from claimwright.plans.evaluation import load_ranked_scores
from claimwright.sources.tables import read_scores, read_table, table_path, write_table
from claimwright.sources.workspace import resolve_output_folder
from claimwright.vocabulary import CONDITION_FLAGS


def _load_ranked_members(
    spark: SparkSession, data_dir: str, scores: str | None, *roster_columns: str
) -> DataFrame:
    members = read_table(spark, data_dir, "members").select(
        "member_id", *roster_columns
    )
    return rank_members(
        join_scored_members(read_scores(spark, data_dir, scores), members), BY_MODEL
    )


@job
def targeting_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_share: float = BUDGET_SHARE,
    scores: str | None = None,
) -> DataFrame:
    """Write each model's care-management list of top-scoring members, limited to the budget share."""
    targeted = _load_ranked_members(spark, data_dir, scores, "plan_type").filter(
        targeting.is_targeted(budget_share)
    )
    path = table_path(resolve_output_folder(spark, out_dir), "targeting_list")
    return write_table(
        targeted.select("model", "member_id", "rank", "score", "plan_type"), path
    )


@job
def adherence_gap_outreach(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = BUDGET_SHARE,
    scores: str | None = None,
) -> DataFrame:
    """List each model's targeted members with a chronic condition and few prescription fills, for pharmacy outreach."""
    targeted = _load_ranked_members(spark, data_dir, scores, *CONDITION_FLAGS).filter(
        targeting.is_targeted(budget_share)
    )
    return targeting.filter_adherence_gaps(
        targeted, read_table(spark, data_dir, "claims")
    ).select(
        "model",
        "member_id",
        "rank",
        "score",
        condition_count().try_cast("int").alias("condition_count"),
        F.col("pharmacy").alias("pharmacy_lines"),
    )


@job
def targeted_cost_trajectory(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = BUDGET_SHARE,
    scores: str | None = None,
) -> DataFrame:
    """Compare quarterly cost per member between each model's targeted members and its other scored members."""
    ranked = _load_ranked_members(spark, data_dir, scores)
    return targeting.quarterly_costs(
        ranked, read_table(spark, data_dir, "claims"), budget_share
    )


@job
def targeting_overlap(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = BUDGET_SHARE,
    scores: str | None = None,
) -> DataFrame:
    """Compute the pairwise overlap between models' outreach lists, overall and for high-cost members."""
    return targeting.compute_list_overlap(
        load_ranked_scores(spark, data_dir, scores), budget_share
    )
