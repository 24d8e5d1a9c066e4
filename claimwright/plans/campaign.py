"""Outreach campaign pipeline: build next year's member outreach list from CSV inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models import comparison
from claimwright.models.boosting import BoostedTrees
from claimwright.models.logistic import LogisticBaseline
from claimwright.models.mars import MarsClassifier
from claimwright.operators.evaluation import BY_MODEL
from claimwright.operators.features import (
    filter_complete_members,
    build_labeled_features,
    next_year_features,
)
from claimwright.operators.measures import open_gaps
from claimwright.operators.ordering import rank_members
from claimwright.operators.splits import holdout_rows, training_rows, with_split
from claimwright.operators.targeting import (
    BUDGET_SHARE,
    is_targeted,
    evaluate_target_lists,
)
from claimwright.plans.catalog import job
from claimwright.plans.inputs import export_tables
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import table_path, write_table
from claimwright.sources.text_files import read_csv_table
from claimwright.sources.workspace import resolve_output_folder, store

# Maps each candidate name to its comparison key and estimator class. Ties go to the first candidate listed.
CANDIDATES = {
    "mars_classifier": (comparison.MARS, MarsClassifier),
    "logistic_baseline": (comparison.BASELINE, LogisticBaseline),
    "gradient_boosting": (comparison.BOOSTING, BoostedTrees),
}


@job
def outreach_campaign(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    budget_share: float = BUDGET_SHARE,
    quoted_line_breaks: bool = False,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Select the model with the best holdout lift at the budget, refit it on all members, and build next year's list.

    Reads ``members.csv``, ``claims.csv`` and ``sdoh.csv``. Writes ``test_scores``, ``model_lift``, ``next_year_scores``
    and ``outreach_list`` as Parquet, and returns every member's score, list rank (if targeted) and open care gaps.
    """
    report_dir = resolve_output_folder(spark, out_dir)
    members, claims, sdoh = (
        store(read_csv_table(spark, csv_dir, table, quoted_line_breaks))
        for table in CORE_TABLES
    )
    features = filter_complete_members(
        build_labeled_features(members, claims, sdoh, levels=levels), levels.features
    )
    best_model_name = _select_best_candidate(
        with_split(features), budget_share, report_dir, levels
    )

    model = CANDIDATES[best_model_name][1](inputCols=levels.features).fit(features)
    scored = model.transform(next_year_features(members, claims, sdoh, levels))
    scores = scored.select("member_id", F.lit(best_model_name).alias("model"), "score")
    scores = write_table(scores, table_path(report_dir, "next_year_scores"))
    targeted = rank_members(scores.dropna(subset=["score"]), BY_MODEL).filter(
        is_targeted(budget_share)
    )
    list_ranks = targeted.select("member_id", F.col("rank").alias("list_rank"))
    all_members = store(
        scores.join(list_ranks, "member_id", "left").join(
            open_gaps(members, claims), "member_id"
        )
    )
    write_table(
        all_members.dropna(subset=["list_rank"]).orderBy("list_rank"),
        table_path(report_dir, "outreach_list"),
    )
    return all_members


@job
def outreach_campaign_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_share: float = BUDGET_SHARE,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Export Parquet tables to CSV under ``inputs`` in the output directory, and run the outreach campaign on them."""
    report_dir = resolve_output_folder(spark, out_dir)
    export_tables(spark, data_dir, f"{report_dir}/inputs")
    return outreach_campaign(
        spark,
        f"{report_dir}/inputs",
        report_dir,
        budget_share,
        quoted_line_breaks=True,
        levels=levels,
    )


def _select_best_candidate(
    split_features: DataFrame, budget_share: float, report_dir: str, levels: Levels
) -> str:
    models = comparison.fit_all_models(training_rows(split_features), levels.features)
    scores = comparison.score_members(
        holdout_rows(split_features),
        {name: models[key] for name, (key, _) in CANDIDATES.items()},
    )
    ranked = rank_members(
        write_table(scores, table_path(report_dir, "test_scores")), BY_MODEL
    )
    lift_metrics = write_table(
        evaluate_target_lists(ranked, budget_share),
        table_path(report_dir, "model_lift"),
    )
    # All lists have the same size and population, so hits give the same ordering as lift without floating-point error.
    return max(CANDIDATES, key=dict(lift_metrics.select("model", "hits").collect()).get)
