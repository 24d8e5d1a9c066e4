"""Column expressions for claim lines.

Amounts are summed as cents in 64-bit integers, which is exact, independent of row order, and faster than
summing ``decimal(18,2)``. Totals are doubles, which are exact to the cent up to 90 trillion dollars.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright.vocabulary import (
    DAYS_PER_YEAR,
    OTHER_CATEGORY,
    PLAN_YEARS,
    SERVICE_CATEGORIES,
)

DAYS_PER_QUARTER = 91

PAID_CENTS = "bigint(paid_amount * 100)"


def paid_cents() -> Column:
    return F.expr(PAID_CENTS)


def sum_cents_sql(condition: str = "true", cents: str = "cents") -> str:
    """Build SQL that sums cents over the matching lines. Billions are summed separately to avoid overflow."""
    billions, remainder = (
        f"sum({cents} {op} 1000000000) FILTER (WHERE {condition})"
        for op in ("DIV", "%")
    )
    return f"({billions} * 1e9 + {remainder})"


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars, treating null (an empty sum) as 0."""
    return F.coalesce(cents, F.lit(0)) / 100


def has_service_date() -> Column:
    """Return true for lines with a valid plan year and service day."""
    return F.col("plan_year").isin(*PLAN_YEARS) & F.col("service_day").between(
        1, DAYS_PER_YEAR
    )


def calendar_day() -> Column:
    """Return the 1-based service day, counted across plan years."""
    return (F.col("plan_year") - 1) * DAYS_PER_YEAR + F.col("service_day")


def week_number() -> Column:
    """Return the 1-based week of the plan year. Week 53 contains only day 365."""
    return F.ceil(F.col("service_day") / 7).cast("int")


def quarter_number() -> Column:
    """Return the quarter of the plan year. Quarters have 91 days; Q4 also includes the last day of the year."""
    return F.least(F.ceil(F.col("service_day") / DAYS_PER_QUARTER), F.lit(4)).cast(
        "int"
    )


def reporting_category() -> Column:
    """Return the service category, mapping unknown and null values to 'other'."""
    category = F.col("service_category")
    return F.when(category.isin(*SERVICE_CATEGORIES), category).otherwise(
        OTHER_CATEGORY
    )
