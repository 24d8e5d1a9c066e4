"""Fit the three risk models on the same training set and compare them on the holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import constant_array
from claimwright.models.boosting import BoostedTrees, build_importance_table
from claimwright.models.logistic import LogisticBaseline
from claimwright.models.mars import MarsClassifier
from claimwright.operators.evaluation import (
    BY_MODEL,
    REPORT_BUDGETS,
    compute_lift_and_capture,
    compute_gain_curve,
    compute_average_precision,
    compute_ranking_metrics,
    compute_roc_curve,
    score_steps,
)
from claimwright.operators.ordering import OrderedFrame, rank_members
from claimwright.operators.splits import holdout_rows, training_rows
from claimwright.session import run_concurrently, temporary_settings
from claimwright.sources.workspace import materialize

BASELINE = "baseline_logreg"
BOOSTING = "gradient_boosting"
MARS = "mars"

# Metrics reported for each model, and decimal places for each metric type.
REPORTED_METRICS = {
    BASELINE: ("roc_auc", "avg_precision"),
    BOOSTING: (
        "roc_auc",
        "avg_precision",
        "lift_at_5pct",
        "lift_at_10pct",
        "capture_at_10pct",
        "capture_at_20pct",
    ),
    MARS: ("roc_auc", "avg_precision", "lift_at_5pct", "capture_at_20pct"),
}
DECIMALS = {
    "roc_auc": 4,
    "avg_precision": 4,
    "lift": 2,
    "capture": 3,
    "base_rate": 4,
    "importance": 4,
}
N_LISTED_HINGES = 12
N_LISTED_FEATURES = 10

# Whole-stage codegen fuses several models' scores into a method too large for the JVM to compile.
# This limit makes Spark fall back to running the operators separately.
SCORING_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

Metrics = dict[tuple[str, str], float | None]


@dataclass(frozen=True)
class ModelComparison:
    """The fitted models, a single-row nested report and the DataFrames for its charts."""

    models: dict[str, Model]
    report: DataFrame
    roc_curve: DataFrame
    gain_curve: DataFrame
    feature_importance: DataFrame


def compare_models(split: DataFrame, features: Sequence[str]) -> ModelComparison:
    """Fit on the training members of a split feature table and evaluate on its test members."""
    spark = split.sparkSession
    models = fit_all_models(training_rows(split), features)
    scores_df = score_members(holdout_rows(split), models)
    ranked_df, steps, top_features = run_concurrently(
        spark,
        partial(rank_members, scores_df, BY_MODEL),
        partial(score_steps, scores_df),
        partial(models[BOOSTING].top_features, spark),
    )
    report_df = _build_nested_report(
        split, _compute_metrics(ranked_df, steps), models[MARS].describe(), top_features
    )
    return ModelComparison(
        models,
        report_df,
        compute_roc_curve(steps),
        compute_gain_curve(ranked_df),
        build_importance_table(spark, top_features),
    )


def fit_all_models(train_df: DataFrame, features: Sequence[str]) -> dict[str, Model]:
    """Fit all three models, running the baseline and MARS concurrently with boosting's long series of short jobs."""
    boosting, (baseline, mars) = run_concurrently(
        train_df.sparkSession,
        lambda: BoostedTrees(inputCols=features).fit(train_df),
        lambda: (
            LogisticBaseline(inputCols=features).fit(train_df),
            MarsClassifier(inputCols=features).fit(train_df),
        ),
    )
    return {BASELINE: baseline, BOOSTING: boosting, MARS: mars}


def with_scores(members: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Add a score column named after each model. Run actions on the result with ``SCORING_SETTINGS`` applied."""
    for name, model in models.items():
        members = (
            model.transform(members).withColumnRenamed("score", name).drop("predicted")
        )
    return members


def score_members(members: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Score members in a single pass and return one row per member and model."""
    with temporary_settings(members.sparkSession, SCORING_SETTINGS):
        wide_df = materialize(
            with_scores(members, models).select("member_id", "label", *models)
        )
    return wide_df.unpivot(["member_id", "label"], list(models), "model", "score")


def _build_nested_report(
    split: DataFrame,
    metrics: Metrics,
    hinges: list[str],
    top_features: list[tuple[str, float]],
) -> DataFrame:
    sections = {
        model: [
            _round_metric(metrics[model, name], name.split("_at_")[0]).alias(name)
            for name in names
        ]
        for model, names in REPORTED_METRICS.items()
    }
    sections[MARS] += [
        F.lit(len(hinges)).alias("n_basis_functions"),
        constant_array(hinges[:N_LISTED_HINGES], "string").alias("selected_basis"),
    ]
    importances = (
        F.struct(F.lit(name), _round_metric(value, "importance"))
        for name, value in top_features[:N_LISTED_FEATURES]
    )
    return split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.bround(F.avg("label"), DECIMALS["base_rate"]).alias("base_rate"),
        *(F.struct(*fields).alias(model) for model, fields in sections.items()),
        F.map_from_entries(F.array(*importances)).alias("top_features"),
    )


def _round_metric(value: float | None, kind: str) -> Column:
    return F.bround(F.lit(value).cast("double"), DECIMALS[kind])


def _compute_metrics(ranked_df: DataFrame, steps: OrderedFrame) -> Metrics:
    """Collect all eight metrics for each model, keyed by (model, metric name)."""
    lift_capture_df = compute_lift_and_capture(ranked_df, REPORT_BUDGETS)
    budget_metrics_df = lift_capture_df.unpivot(
        ["model", "budget_pct"], ["lift", "capture"], "kind", "value"
    )
    metric_dfs = [
        compute_ranking_metrics(ranked_df).select("model", F.lit("roc_auc"), "roc_auc"),
        compute_average_precision(steps).select(
            "model", F.lit("avg_precision"), "avg_precision"
        ),
        budget_metrics_df.select(
            "model", F.format_string("%s_at_%dpct", "kind", "budget_pct"), "value"
        ),
    ]
    return {
        (model, name): value
        for model, name, value in reduce(DataFrame.union, metric_dfs).collect()
    }


def flatten_report(report_df: DataFrame) -> DataFrame:
    """Flatten a nested report to one row per metric, with the model name in ``segment``."""
    paths = [(None, name) for name in ("n_train", "n_test", "base_rate")]
    paths += [
        (model, name) for model, names in REPORTED_METRICS.items() for name in names
    ]
    paths += [(MARS, "n_basis_functions")]
    metric_structs = (
        F.struct(
            F.lit(model).cast("string").alias("segment"),
            F.lit(name).alias("item"),
            F.col(f"{model}.{name}" if model else name)
            .cast("double")
            .alias("model_value"),
        )
        for model, name in paths
    )
    return report_df.select(F.inline(F.array(*metric_structs)))
