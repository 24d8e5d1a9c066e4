"""The model training job and the end-to-end annual pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models.comparison import compare_models, flatten_report
from claimwright.models.storage import save_model
from claimwright.operators import measures
from claimwright.operators.features import (
    aggregate_by_claimant,
    filter_complete_members,
    build_features_from_aggregates,
)
from claimwright.operators.splits import with_split
from claimwright.operators.utilization import line_count_aggregates, join_to_roster
from claimwright.plans.catalog import job
from claimwright.plans.features import member_features
from claimwright.plans.inputs import export_tables
from claimwright.plans.quality import (
    BY_PLAN,
    OVERALL_REPORT,
    PLAN_REPORT,
    publish_rates,
)
from claimwright.session import run_concurrently
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import table_path, write_table
from claimwright.sources.text_files import (
    csv_table_path,
    read_csv,
    read_csv_table,
    read_json,
    write_json,
)
from claimwright.sources.workspace import resolve_output_folder, store
from claimwright.vocabulary import OUTCOME_YEAR

MODEL_REPORT = "model_results"


def saved_model_path(report_dir: str, model_name: str) -> str:
    return f"{report_dir}/models/{model_name}"


def publish_model_results(
    features: DataFrame, report_dir: str, levels: Levels
) -> DataFrame:
    """Run ``publish_comparison`` on a train/test split of the members with complete features."""
    return publish_comparison(
        with_split(filter_complete_members(features, levels.features)),
        report_dir,
        levels,
    )


def publish_comparison(
    split_features: DataFrame, report_dir: str, levels: Levels
) -> DataFrame:
    """Compare the three models on a train/test split, save the models and report, and read the report back."""
    spark = split_features.sparkSession
    comparison = compare_models(split_features, levels.features)
    models_by_path = {
        saved_model_path(report_dir, name): model
        for name, model in comparison.models.items()
    }
    report_path = f"{report_dir}/{MODEL_REPORT}.json"
    run_concurrently(
        spark,
        partial(write_json, comparison.report, report_path),
        partial(write_table, comparison.roc_curve, table_path(report_dir, "roc_curve")),
        partial(
            write_table, comparison.gain_curve, table_path(report_dir, "gain_curve")
        ),
        partial(
            write_table,
            comparison.feature_importance,
            table_path(report_dir, "feature_importance"),
        ),
        *(
            partial(save_model, spark, model, path)
            for path, model in models_by_path.items()
        ),
    )
    return read_json(spark, report_path, comparison.report.schema)


def publish_quality_reports(matrix: DataFrame, report_dir: str) -> dict[str, DataFrame]:
    """Write the overall and per-plan quality reports for a visit matrix, and read them back keyed by name."""
    plan_rates = measures.with_rate(measures.compute_measure_counts(matrix, BY_PLAN))
    by_plan = publish_rates(plan_rates, report_dir, PLAN_REPORT, BY_PLAN)
    overall = publish_rates(measures.roll_up_rates(by_plan), report_dir, OVERALL_REPORT)
    return {
        name: read_csv(
            matrix.sparkSession,
            csv_table_path(report_dir, name),
            rates.schema,
            quoted_line_breaks=True,
        )
        for name, rates in {OVERALL_REPORT: overall, PLAN_REPORT: by_plan}.items()
    }


@job
def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Fit the logistic, boosted-tree and spline models on the same split, and report their holdout performance.

    Writes ``model_results.json``, the ROC and gain curves, the 15 most important features and the fitted models.
    """
    return publish_model_results(
        member_features(spark, data_dir, levels=levels),
        resolve_output_folder(spark, out_dir),
        levels,
    )


@job
def annual_report(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    quoted_line_breaks: bool = False,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Build the annual models and quality reports from ``members.csv``, ``claims.csv`` and ``sdoh.csv``.

    Writes the same outputs as ``model_comparison`` and the two quality jobs, then reads the reports back and returns
    one row per metric. Set ``quoted_line_breaks`` to allow multiline CSV values.
    """
    report_dir = resolve_output_folder(spark, out_dir)
    members, claims, sdoh = (
        read_csv_table(spark, csv_dir, table, quoted_line_breaks)
        for table in CORE_TABLES
    )
    # Parse and shuffle claims once, and reuse the result for both features and quality measures.
    lines = store(claims.drop("service_day"))
    per_claimant = store(
        aggregate_by_claimant(
            lines, *line_count_aggregates(f"plan_year = {OUTCOME_YEAR}"), levels=levels
        )
    )

    features = build_features_from_aggregates(
        members, per_claimant, sdoh, levels=levels
    )
    model_results, quality_reports = run_concurrently(
        spark,
        lambda: publish_model_results(features, report_dir, levels),
        lambda: publish_quality_reports(
            join_to_roster(members, per_claimant), report_dir
        ),
    )
    metrics = flatten_report(model_results).withColumn("report", F.lit(MODEL_REPORT))
    for name, rates in quality_reports.items():
        renamed = rates.withColumnsRenamed({"plan_type": "segment", "measure": "item"})
        metrics = metrics.unionByName(
            renamed.withColumn("report", F.lit(name)), allowMissingColumns=True
        )
    return metrics.select(
        "report",
        "segment",
        "item",
        "eligible_population",
        "numerator",
        "rate_pct",
        "model_value",
    )


@job
def annual_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Export Parquet tables to CSV under ``inputs`` in the output directory, and run the annual pipeline on them."""
    report_dir = resolve_output_folder(spark, out_dir)
    export_tables(spark, data_dir, f"{report_dir}/inputs")
    return annual_report(
        spark,
        f"{report_dir}/inputs",
        report_dir,
        quoted_line_breaks=True,
        levels=levels,
    )
