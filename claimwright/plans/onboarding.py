"""Jobs for onboarding a new book of business: train on its own categorical levels, or apply an existing model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models.comparison import (
    BASELINE,
    BOOSTING,
    MARS,
    SCORING_SETTINGS,
    with_scores,
)
from claimwright.models.mars import MarsClassifier
from claimwright.models.storage import load_model, save_model
from claimwright.operators.discovery import MAX_LEVELS, discover_levels
from claimwright.operators.evaluation import (
    BY_MODEL,
    compute_lift_and_capture,
    compute_ranking_metrics,
)
from claimwright.operators.features import (
    filter_complete_members,
    build_labeled_features,
)
from claimwright.operators.ordering import rank_members
from claimwright.operators.outcomes import TARGET
from claimwright.operators.splits import with_split
from claimwright.operators.targeting import BUDGET_SHARE, is_targeted
from claimwright.plans.annual import publish_comparison, saved_model_path
from claimwright.plans.catalog import job
from claimwright.plans.features import build_modeling_table
from claimwright.plans.inputs import export_tables, load_claim_lines, load_member_lines
from claimwright.session import temporary_settings
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import read_table, table_path, write_table
from claimwright.sources.text_files import read_csv_table, write_json
from claimwright.sources.workspace import resolve_output_folder, store

SCORE_COLUMNS = {
    BASELINE: "logistic_score",
    BOOSTING: "boosting_score",
    MARS: "mars_score",
}

# Outreach budgets, in percent, at which a transferred model's lift and capture are reported.
LIFT_BUDGET, CAPTURE_BUDGET = 5, 20


@job
def discovered_training(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    quoted_line_breaks: bool = True,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Fit, compare and save the three risk models on every plan and service category found in a payer's CSV files.

    Reads ``members.csv``, ``claims.csv`` and ``sdoh.csv`` once each; ``quoted_line_breaks`` allows multiline
    values. Writes all ``model_comparison`` outputs, then writes and returns ``member_scores``: the saved models'
    scores for each member with complete features. Raises an error if there are more than ``max_levels`` levels.
    """
    folder = resolve_output_folder(spark, out_dir)
    members, claims, sdoh = (
        store(read_csv_table(spark, csv_dir, name, quoted_line_breaks))
        for name in CORE_TABLES
    )
    levels = discover_levels(members, claims, max_levels)
    split_df = with_split(
        filter_complete_members(
            build_labeled_features(members, claims, sdoh, levels=levels),
            levels.features,
        )
    )
    publish_comparison(split_df, folder, levels)
    models = {
        column: load_model(spark, saved_model_path(folder, name))
        for name, column in SCORE_COLUMNS.items()
    }
    n_features = F.lit(len(levels.features)).alias("n_features")
    scores = with_scores(split_df, models).select(
        "member_id", "label", "split", n_features, *models
    )
    with temporary_settings(spark, SCORING_SETTINGS):
        return write_table(scores, table_path(folder, "member_scores"))


@job
def discovered_training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Export the Parquet tables as CSV to ``inputs`` in the output folder, then run ``discovered_training`` on them."""
    folder = resolve_output_folder(spark, out_dir)
    export_tables(spark, data_dir, f"{folder}/inputs")
    return discovered_training(spark, f"{folder}/inputs", folder, max_levels=max_levels)


@job
def new_book_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    budget_share: float = BUDGET_SHARE,
) -> DataFrame:
    """Score and rank members from two raw extracts with a saved model, and evaluate it against their outcomes.

    Reads ``member_csv_lines``, ``claim_csv_lines`` and ``sdoh``; the model is not refitted. Writes the ``accepted`` and
    ``quarantine`` tables, ``scores``, ``outreach_list`` and ``metrics.json``. Returns each member's label (based on
    this book's own cost threshold), score (null if a feature is missing) and outreach rank (null if not targeted).
    """
    folder = resolve_output_folder(spark, out_dir)
    model = load_model(spark, model_dir)
    members, _ = load_member_lines(spark, data_dir, folder)
    claims, _ = load_claim_lines(spark, data_dir, folder)
    levels = Levels.of_features(model.getInputCols())
    scored = model.transform(
        build_labeled_features(
            members, claims, read_table(spark, data_dir, "sdoh"), levels=levels
        )
    )
    scores = scored.select("member_id", F.col(TARGET).alias("label"), "score")
    scores = write_table(scores, table_path(folder, "scores"))

    ranked = rank_members(
        scores.filter(F.col("score").isNotNull()).withColumn("model", F.lit("saved")),
        BY_MODEL,
    )
    write_json(_transfer_metrics(ranked), f"{folder}/metrics.json")
    list_ranks = ranked.select(
        *scores.columns,
        F.when(is_targeted(budget_share), F.col("rank")).alias("list_rank"),
    )
    write_table(
        list_ranks.dropna(subset=["list_rank"]).orderBy("list_rank"),
        table_path(folder, "outreach_list"),
    )
    return list_ranks.unionByName(
        scores.filter(F.col("score").isNull()), allowMissingColumns=True
    )


@job
def new_book_scoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_share: float = BUDGET_SHARE,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Fit and save the MARS model on the members in ``data_dir``, then run ``new_book_scoring`` on its raw extracts."""
    folder = resolve_output_folder(spark, out_dir)
    model = MarsClassifier(inputCols=levels.features).fit(
        build_modeling_table(spark, data_dir, levels)
    )
    save_model(spark, model, saved_model_path(folder, MARS))
    return new_book_scoring(
        spark, data_dir, saved_model_path(folder, MARS), folder, budget_share
    )


def _transfer_metrics(ranked: DataFrame) -> DataFrame:
    """Return ROC AUC, lift and capture as a single row, even if no member has a score."""

    def metric_at_budget(metric: str, budget_pct: int) -> Column:
        return F.max(F.when(F.col("budget_pct") == budget_pct, F.col(metric))).alias(
            f"{metric}_at_{budget_pct}pct"
        )

    metrics = (
        compute_ranking_metrics(ranked)
        .select("roc_auc")
        .unionByName(
            compute_lift_and_capture(ranked, (LIFT_BUDGET, CAPTURE_BUDGET)),
            allowMissingColumns=True,
        )
    )
    auc = F.max("roc_auc").alias("roc_auc")
    return metrics.agg(
        auc,
        metric_at_budget("lift", LIFT_BUDGET),
        metric_at_budget("capture", CAPTURE_BUDGET),
    )
