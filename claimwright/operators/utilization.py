"""Utilization per member: spend, claim line counts and acute events.

Each summary is a single conditional aggregation. Map-side partial aggregation reduces a skewed key, such as a
pooled account, to one row per task before the shuffle, and the roster is joined to one row per member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import sum_cents_sql, paid_cents, reporting_category
from claimwright.operators.grouping import aggregate_by
from claimwright.operators.joins import lookup_join
from claimwright.vocabulary import OTHER_CATEGORY, OUTCOME_YEAR, SERVICE_CATEGORIES

# Aggregate expressions over ``cents`` and ``category``. Both are null for claim lines excluded from a summary.
USAGE_AGGREGATES = {
    "total_paid": f"coalesce({sum_cents_sql()}, 0) / 100",
    "claim_count": "count(category)",
    "avg_claim": f"coalesce(try_divide({sum_cents_sql()}, 100 * count(cents)), 0)",
    "max_claim": "coalesce(max(cents), 0) / 100",
    **{
        f"paid_{category}": f"coalesce({sum_cents_sql(f'category = {category!r}')}, 0) / 100"
        for category in (*SERVICE_CATEGORIES, OTHER_CATEGORY)
    },
    "er_visits": "count_if(category = 'emergency')",
    "ip_admits": "count_if(category = 'inpatient')",
}


def usage_aggregates(*names: str, prefix: str = "") -> list[Column]:
    """Return the named ``USAGE_AGGREGATES`` as column expressions."""
    return [F.expr(f"{USAGE_AGGREGATES[name]} AS {prefix}{name}") for name in names]


def filter_claims(
    claims: DataFrame, plan_year: int, category: str | None = None
) -> DataFrame:
    """Filter claims by plan year and, optionally, service category. Both predicates are pushed down to the scan."""
    lines = claims.filter(F.col("plan_year") == plan_year)
    return (
        lines
        if category is None
        else lines.filter(F.col("service_category") == category)
    )


def filter_cohort_lines(
    members: DataFrame, claims: DataFrame, condition: Column | str
) -> DataFrame:
    """Return the claim lines of members matching ``condition``, preserving duplicates."""
    return lookup_join(
        claims,
        members.filter(condition).select("member_id"),
        ["member_id"],
        "left_semi",
    )


def join_to_roster(members: DataFrame, member_metrics: DataFrame) -> DataFrame:
    """Left-join metrics to the roster. Members without claims get zeros; claimants not on the roster are dropped."""
    metric_columns = [name for name in member_metrics.columns if name != "member_id"]
    return members.join(member_metrics, "member_id", "left").fillna(0, metric_columns)


def aggregate_yearly_usage(claims: DataFrame, *metrics: str) -> DataFrame:
    """Compute the named ``USAGE_AGGREGATES`` (all by default) per claimant and plan year. Supports streaming input."""
    group_keys = ["member_id", "plan_year"]
    valid_claims = claims.filter(
        F.col("member_id").isNotNull() & F.col("plan_year").isNotNull()
    )
    lines = valid_claims.select(
        *group_keys, paid_cents().alias("cents"), reporting_category().alias("category")
    )
    return aggregate_by(
        lines, group_keys, *usage_aggregates(*(metrics or USAGE_AGGREGATES))
    )


def line_count_aggregates(
    condition: str = "true", alias_template: str = "{}"
) -> list[Column]:
    """Build one count per service category of claim lines matching a SQL condition, named by ``alias_template``."""
    return [
        F.expr(
            f"count_if({condition} AND service_category = '{category}') AS {alias_template.format(category)}"
        )
        for category in SERVICE_CATEGORIES
    ]


def count_lines_by_category(
    claims: DataFrame, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Count each claimant's claim lines in a plan year, with one column per service category."""
    return (
        filter_claims(claims, plan_year)
        .groupBy("member_id")
        .agg(*line_count_aggregates())
    )


def visit_matrix(
    members: DataFrame, claims: DataFrame, plan_year: int = OUTCOME_YEAR
) -> DataFrame:
    """Return the roster with each member's claim line count per service category."""
    return join_to_roster(members, count_lines_by_category(claims, plan_year))
