"""Jobs that compute rule-based expected values and compare them with actuals."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.operators import expectations
from claimwright.plans.catalog import job
from claimwright.sources.tables import read_table, read_tables


@job
def expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's expected annual cost from age, chronic conditions and area deprivation."""
    expected_costs = expectations.with_expected_cost(
        *read_tables(spark, data_dir, "members", "sdoh")
    )
    return expected_costs.select(
        "member_id", "base_cost", "condition_factor", "area_factor", "expected_cost"
    )


@job
def expected_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive enrollment-adjusted spend and claim volume from expected cost for each member and year."""
    return expectations.expected_usage(*read_tables(spark, data_dir, "members", "sdoh"))


@job
def expected_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's age-adjusted probability and recorded flag for each chronic condition."""
    return expectations.condition_probabilities(
        read_table(spark, data_dir, "members")
    ).drop("zip3")


@job
def actual_vs_expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual year-2 spend with risk-adjusted expected cost for each plan and area."""
    return expectations.cost_against_expectation(
        *read_tables(spark, data_dir, "members", "claims", "sdoh")
    )


@job
def prevalence_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded prevalence with age-adjusted expected prevalence for each area and condition."""
    return expectations.actual_vs_expected_prevalence(
        *read_tables(spark, data_dir, "members", "sdoh")
    )
