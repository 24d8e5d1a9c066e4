"""Jobs that read claim lines from a streaming file source.

Each run processes the files that have arrived since the last run on the same ``out_dir``, stops, and returns the
current result. To keep a stream running, call ``start`` on the classes in ``claimwright.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from claimwright.plans.catalog import job
from claimwright.sources.tables import read_table, read_tables, stream_table
from claimwright.sources.workspace import resolve_output_folder
from claimwright.streaming.intake import ClaimIntake
from claimwright.streaming.members import LiveRiskScores, LiveUtilization
from claimwright.streaming.reports import LiveMeasures, WeeklySpend
from claimwright.streaming.worklists import HighCostAlerts, OpenFollowups


@job
def stream_claim_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each line of the late-claims feed exactly once, quarantining those without a known member."""
    intake = ClaimIntake(
        read_table(spark, data_dir, "members"),
        f"{resolve_output_folder(spark, out_dir)}/claim_intake",
    )
    return intake.catch_up(stream_table(spark, data_dir, "late_claims"))


@job
def stream_member_utilization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each claimant's yearly spend and acute-event counts."""
    utilization = LiveUtilization(
        spark, f"{resolve_output_folder(spark, out_dir)}/member_utilization"
    )
    return utilization.catch_up(stream_table(spark, data_dir, "claims"))


@job
def stream_quality_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each plan's year-2 quality rates."""
    rates = LiveMeasures(
        read_table(spark, data_dir, "members"),
        f"{resolve_output_folder(spark, out_dir)}/quality_measures",
    )
    return rates.catch_up(stream_table(spark, data_dir, "claims"))


@job
def stream_weekly_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update spend per plan, category and service week, restating weeks when late lines arrive."""
    weekly_spend = WeeklySpend(
        read_table(spark, data_dir, "members"),
        f"{resolve_output_folder(spark, out_dir)}/weekly_spend",
    )
    return weekly_spend.catch_up(stream_table(spark, data_dir, "claims"))


@job
def stream_high_cost_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag members whose cumulative year-2 spend reaches the year-1 top-decile threshold, and record the day."""
    members, claim_history = read_tables(spark, data_dir, "members", "claims")
    alerts = HighCostAlerts(
        members,
        claim_history,
        f"{resolve_output_folder(spark, out_dir)}/high_cost_alerts",
    )
    return alerts.catch_up(stream_table(spark, data_dir, "claims"))


@job
def stream_open_followups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a worklist of inpatient days with no follow-up office visit within 30 days."""
    worklist = OpenFollowups(
        read_table(spark, data_dir, "members"),
        f"{resolve_output_folder(spark, out_dir)}/open_followups",
    )
    return worklist.catch_up(stream_table(spark, data_dir, "claims"))


@job
def stream_risk_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore members with the stored hinge models as their year-1 claim lines arrive."""
    members, sdoh, terms = read_tables(
        spark, data_dir, "members", "sdoh", "hinge_terms"
    )
    scores = LiveRiskScores(
        members, sdoh, terms, f"{resolve_output_folder(spark, out_dir)}/risk_scores"
    )
    return scores.catch_up(stream_table(spark, data_dir, "claims"))
