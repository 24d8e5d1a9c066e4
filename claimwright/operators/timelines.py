"""Member claim timelines: follow-up visits after inpatient days, and cumulative spend.

Claim lines are pre-aggregated by member and day. Each member then has at most one row per calendar day,
regardless of claim volume, which bounds the size of every window partition in this module.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.claims import (
    calendar_day,
    sum_cents_sql,
    has_service_date,
    paid_cents,
)
from claimwright.operators.grouping import aggregate_by
from claimwright.operators.outcomes import meets_threshold
from claimwright.operators.utilization import filter_claims
from claimwright.vocabulary import VISIT_CATEGORIES

FOLLOWUP_DAYS = 30


def aggregate_daily_care(claims: DataFrame) -> DataFrame:
    """Count inpatient and office-visit claim lines per claimant and calendar day."""
    category = F.col("service_category")
    return (
        claims.filter(F.col("member_id").isNotNull() & has_service_date())
        .filter(category.isin("inpatient", *VISIT_CATEGORIES))
        .groupBy("member_id", calendar_day().alias("day"))
        .agg(
            F.count_if(category == "inpatient").alias("inpatient_lines"),
            F.count_if(category != "inpatient").alias("visit_lines"),
        )
    )


def stays_with_followup(daily_care: DataFrame) -> DataFrame:
    """Compute days to the next visit and visits within 30 days for each inpatient day in ``aggregate_daily_care``."""
    # Sort descending so that later days form an expanding window frame.
    day_desc_window = Window.partitionBy("member_id").orderBy(F.desc("day"))
    visit_day = F.when(F.col("visit_lines") > 0, F.col("day"))
    next_visit_day = F.min(visit_day).over(
        day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    followup_visits = F.sum("visit_lines").over(
        day_desc_window.rangeBetween(-FOLLOWUP_DAYS, -1)
    )
    return daily_care.select(
        "member_id",
        F.col("day").alias("stay_day"),
        "inpatient_lines",
        (next_visit_day - F.col("day")).alias("days_to_visit"),
        F.coalesce(followup_visits, F.lit(0)).alias("visits_30d"),
    ).filter(F.col("inpatient_lines") > 0)


def aggregate_daily_spend(claims: DataFrame, plan_year: int) -> DataFrame:
    """Sum paid cents per claimant and day for one plan year, omitting days with no paid amount."""
    lines = (
        filter_claims(claims, plan_year)
        .filter(
            F.col("member_id").isNotNull()
            & has_service_date()
            & F.col("paid_amount").isNotNull()
        )
        .select(
            "member_id", F.col("service_day").alias("day"), paid_cents().alias("cents")
        )
    )
    return aggregate_by(
        lines, ["member_id", "day"], F.expr(sum_cents_sql()).alias("cents")
    )


def find_first_threshold_crossings(
    daily_spend: DataFrame, threshold_cents: float | None
) -> DataFrame:
    """Find the first day each claimant's cumulative spend reaches the threshold.

    Takes the output of ``aggregate_daily_spend``. Claimants who never reach the threshold get nulls.
    """
    window = (
        Window.partitionBy("member_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    crossing_day = F.when(meets_threshold("to_date", threshold_cents), F.col("day"))
    return (
        daily_spend.withColumn("to_date", F.sum("cents").over(window))
        .groupBy("member_id")
        .agg(
            F.min(crossing_day).alias("alert_day"),
            (F.min_by("to_date", crossing_day) / 100).alias("paid_to_date"),
        )
    )
