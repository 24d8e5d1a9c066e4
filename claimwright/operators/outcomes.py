"""Member costs per plan year and high-cost labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import PAID_CENTS, sum_cents_sql, cents_to_dollars
from claimwright.operators.quantiles import exact_quantile
from claimwright.operators.utilization import join_to_roster
from claimwright.sources.workspace import store
from claimwright.vocabulary import HISTORY_YEAR, OUTCOME_YEAR

HIGH_COST_QUANTILE = 0.9
HISTORY_CENTS = f"y{HISTORY_YEAR}_cents"
OUTCOME_CENTS = f"y{OUTCOME_YEAR}_cents"
OUTCOME = "y2_total_paid"
TARGET = "target_high_cost_y2"


def year_cents(plan_year: int) -> Column:
    """Return the ``y<year>_cents`` aggregate: the total paid amount for one plan year."""
    return F.expr(sum_cents_sql(f"plan_year = {plan_year}", PAID_CENTS)).alias(
        f"y{plan_year}_cents"
    )


def with_yearly_cents(
    members: DataFrame, claims: DataFrame, *plan_years: int
) -> DataFrame:
    """Add ``y<year>_cents`` to the roster for each plan year, defaulting to 0 for members with no paid amounts."""
    claim_lines = claims.filter(F.col("plan_year").isin(*plan_years))
    return join_to_roster(
        members, claim_lines.groupBy("member_id").agg(*map(year_cents, plan_years))
    )


def meets_threshold(cents_col: str, threshold: float | None) -> Column:
    """Return true for amounts at or above a threshold in cents, so tied members get the same result.

    Thresholds are computed and compared in cents so that equality at the threshold is exact.
    """
    return F.col(cents_col) >= F.lit(threshold).cast("double")


def with_high_cost_label(
    costs: DataFrame, quantile: float = HIGH_COST_QUANTILE
) -> DataFrame:
    """Add the outcome in dollars, its exact quantile as ``threshold``, and the high-cost label.

    ``costs`` has one row per member with ``OUTCOME_CENTS``. It is materialized here, so reusing the result does
    not rescan claims and computing the threshold reads only one column.
    """
    totals = store(costs)
    threshold = exact_quantile(totals, OUTCOME_CENTS, quantile)
    return totals.withColumns(
        {
            OUTCOME: cents_to_dollars(OUTCOME_CENTS),
            "threshold": cents_to_dollars(F.lit(threshold)),
            TARGET: meets_threshold(OUTCOME_CENTS, threshold).cast("int"),
        }
    )


def label_members(
    members: DataFrame, claims: DataFrame, quantile: float = HIGH_COST_QUANTILE
) -> DataFrame:
    """Add the outcome-year cost and label to the roster. Pass only the roster columns needed downstream."""
    return with_high_cost_label(
        with_yearly_cents(members, claims, OUTCOME_YEAR), quantile
    )
