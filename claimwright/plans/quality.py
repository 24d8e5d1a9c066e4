"""Care-quality reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from claimwright.functions.members import condition_count
from claimwright.operators import ingest, measures, roster, timelines, utilization
from claimwright.plans.catalog import job
from claimwright.plans.inputs import load_claim_lines, load_member_lines
from claimwright.sources.tables import read_tables
from claimwright.sources.text_files import csv_table_path, write_csv
from claimwright.sources.workspace import materialize, resolve_output_folder
from claimwright.vocabulary import OUTCOME_YEAR

OVERALL_REPORT = "quality_measures_overall"
PLAN_REPORT = "quality_measures_by_plan"
BY_PLAN = ("plan_type",)
UNMANAGED_CHRONIC_FILTER = (
    "condition_count >= 1 AND emergency >= 1 AND primary_care = 0"
)


def publish_rates(
    rates: DataFrame, folder: str, report_name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write measure rates to ``<report_name>.csv``, with segments ascending and measures in report order."""
    sorted_rates = materialize(measures.sort_for_report(rates, group_cols))
    write_csv(sorted_rates, csv_table_path(folder, report_name))
    return sorted_rates


@job
def quality_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Report the five care-quality rates across all members."""
    rates = measures.compute_measure_rates(
        *read_tables(spark, data_dir, "members", "claims"), plan_year=plan_year
    )
    return publish_rates(rates, resolve_output_folder(spark, out_dir), OVERALL_REPORT)


@job
def quality_measures_by_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Report the five care-quality rates by plan. Members with a null plan form a separate group."""
    rates = measures.compute_measure_rates(
        *read_tables(spark, data_dir, "members", "claims"), BY_PLAN, plan_year
    )
    return publish_rates(
        rates, resolve_output_folder(spark, out_dir), PLAN_REPORT, BY_PLAN
    )


@job
def raw_extract_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Build the per-plan quality report from raw roster and claim extracts. Invalid lines are quarantined."""
    folder = resolve_output_folder(spark, out_dir)
    members, _ = load_member_lines(spark, data_dir, folder)
    claims, _ = load_claim_lines(spark, data_dir, folder)
    return publish_rates(
        measures.compute_measure_rates(members, claims, BY_PLAN, plan_year),
        folder,
        PLAN_REPORT,
        BY_PLAN,
    )


@job
def visit_matrix(
    spark: SparkSession, data_dir: str, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Count claim lines by member and service category. All quality measures are derived from these counts."""
    members, claims = read_tables(spark, data_dir, "members", "claims")
    return utilization.visit_matrix(members.select("member_id"), claims, plan_year)


@job
def cohort_filter(
    spark: SparkSession,
    data_dir: str,
    rule: Column | str = UNMANAGED_CHRONIC_FILTER,
    plan_year: int = OUTCOME_YEAR,
) -> DataFrame:
    """Filter members by a predicate: by default, those with a chronic condition, emergency care and no primary care.

    ``rule`` may reference roster columns, ``condition_count`` and the year's claim line count per service category.
    """
    visit_counts = utilization.visit_matrix(
        *read_tables(spark, data_dir, "members", "claims"), plan_year
    )
    return visit_counts.withColumn("condition_count", condition_count()).filter(rule)


@job
def member_care_gaps(
    spark: SparkSession, data_dir: str, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """List every member's open care gaps and the number of claim lines needed to close each."""
    return measures.find_care_gaps(
        *read_tables(spark, data_dir, "members", "claims"), plan_year
    )


@job
def measure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's rates year over year, counting the members whose care gaps closed or opened."""
    return measures.compare_year_over_year(
        *read_tables(spark, data_dir, "members", "claims"), BY_PLAN
    )


@job
def measure_rollup(
    spark: SparkSession, data_dir: str, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Compute rates by plan and area with all subtotals. ``level`` distinguishes subtotals from null grouping keys."""
    return measures.rates_with_subtotals(
        *read_tables(spark, data_dir, "members", "claims"), plan_year
    )


@job
def measures_by_deprivation(
    spark: SparkSession, data_dir: str, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Compute rates by member deprivation quintile, where quintile 1 is the least deprived."""
    return measures.rates_by_deprivation(
        *read_tables(spark, data_dir, "members", "claims", "sdoh"), plan_year
    )


@job
def measure_restatement(
    spark: SparkSession, data_dir: str, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Restate the per-plan report after late-arriving claims and roster updates, alongside the original rates."""
    members, claims, late_claims, updates = read_tables(
        spark, data_dir, "members", "claims", "late_claims", "member_updates"
    )
    updated_roster = roster.enrolled_members(
        roster.apply_updates(roster.build_initial_state(members), updates)
    )
    return measures.compare_restated_rates(
        members,
        updated_roster,
        ingest.claim_history(claims, late_claims),
        BY_PLAN,
        plan_year,
    )


@job
def inpatient_followup_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member and inpatient day, find the next office visit and count office visits within 30 days."""
    members, claims = read_tables(spark, data_dir, "members", "claims")
    return members.select("member_id").join(
        timelines.stays_with_followup(timelines.aggregate_daily_care(claims)),
        "member_id",
    )
