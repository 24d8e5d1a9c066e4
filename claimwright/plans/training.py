"""Jobs that fit models to predict next year's high-cost members. Members with a missing feature are excluded."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.members import is_new_enrollee
from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models.boosting import BoostedTrees, build_importance_table
from claimwright.models.logistic import LogisticBaseline, fit_baselines
from claimwright.operators.evaluation import compute_ranking_metrics
from claimwright.operators.features import with_roster_features
from claimwright.operators.ordering import rank_members
from claimwright.operators.outcomes import TARGET, label_members
from claimwright.operators.splits import holdout_rows, training_rows, with_split
from claimwright.plans.catalog import job
from claimwright.plans.features import build_modeling_table
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import read_tables
from claimwright.sources.text_files import csv_table_path, write_csv
from claimwright.sources.workspace import materialize, resolve_output_folder
from claimwright.vocabulary import AREA_INDICES


def train_and_score(members: DataFrame, estimator: Estimator) -> DataFrame:
    """Split a modeling table into training and test sets, fit on the training set, and score both."""
    split_df = with_split(members)
    model = estimator.fit(training_rows(split_df))
    return model.transform(split_df).select(
        "member_id", "label", "split", "score", "predicted"
    )


@job
def logistic_baseline(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Fit the standardized logistic baseline and score the training and test sets."""
    return train_and_score(
        build_modeling_table(spark, data_dir, levels),
        LogisticBaseline(inputCols=levels.features),
    )


@job
def gradient_boosting(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Fit 300 boosted trees and score the training and test sets."""
    return train_and_score(
        build_modeling_table(spark, data_dir, levels),
        BoostedTrees(inputCols=levels.features),
    )


@job
def feature_importance(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Rank the top 15 features of the boosted trees by importance."""
    train_df = training_rows(with_split(build_modeling_table(spark, data_dir, levels)))
    model = BoostedTrees(inputCols=levels.features).fit(train_df)
    return build_importance_table(spark, model.top_features(spark))


@job
def logistic_risk_drivers(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Fit the baseline on all members and report each feature's standardized coefficient."""
    return (
        LogisticBaseline(inputCols=levels.features)
        .fit(build_modeling_table(spark, data_dir, levels))
        .weight_table(spark)
    )


@job
def sdoh_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Run an ablation of the SDOH area indices by scoring members with baselines fitted with and without them.

    Writes both models' test ROC-AUC, segmented by thin and full claims history, to ``area_ablation_auc.csv``.
    """
    split_df = with_split(build_modeling_table(spark, data_dir, levels))
    feature_sets = [levels.features, levels.features_without(*AREA_INDICES)]
    full_model, ablated_model = fit_baselines(training_rows(split_df), feature_sets)
    scores = materialize(
        split_df.select(
            "member_id",
            "label",
            is_new_enrollee().alias("thin_history"),
            "split",
            full_model.score().alias("score_with"),
            ablated_model.score().alias("score_without"),
        )
    )
    group_cols = ["model", "thin_history"]
    test_scores = holdout_rows(scores).unpivot(
        ["member_id", "label", "thin_history"],
        ["score_with", "score_without"],
        "model",
        "score",
    )
    report = compute_ranking_metrics(
        rank_members(test_scores, group_cols), group_cols
    ).orderBy(*group_cols)
    write_csv(
        report,
        csv_table_path(resolve_output_folder(spark, out_dir), "area_ablation_auc"),
    )
    return scores


@job
def cold_start_model(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Score new enrollees with a baseline that uses no claims features, fitted on members with a full history."""
    roster, claims, sdoh = read_tables(spark, data_dir, *CORE_TABLES)
    members = label_members(
        with_roster_features(roster, sdoh, levels), claims
    ).withColumn("label", F.col(TARGET))
    enrollment_features = levels.features_without(
        "months_enrolled_y1", *levels.usage_features
    )
    model = LogisticBaseline(inputCols=enrollment_features).fit(
        members.filter(~is_new_enrollee())
    )
    new_enrollees = members.filter(is_new_enrollee())
    return model.transform(new_enrollees).select(
        "member_id", "months_enrolled_y1", "score", "label"
    )
