"""Column expressions for the member roster."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright.vocabulary import CONDITION_FLAGS

# Members enrolled for fewer months than this have too little claims history to be informative.
FULL_HISTORY_MONTHS = 6


def condition_count() -> Column:
    """Sum the condition flags, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({flag}, 0L)" for flag in CONDITION_FLAGS))


def is_chronic() -> Column:
    return condition_count() >= 1


def has_condition(condition: str) -> Column:
    """Return true only where the condition flag is exactly 1."""
    return F.col(f"cond_{condition}").eqNullSafe(1)


def is_new_enrollee() -> Column:
    """Return true for new enrollees, or null where the months of enrollment are unknown."""
    return F.col("months_enrolled_y1") < FULL_HISTORY_MONTHS


def indicator(column: str, value: str) -> Column:
    """Return 1 where the column equals ``value``, otherwise 0."""
    return F.col(column).eqNullSafe(value).cast("int")
