"""Null-safe arithmetic: a null input or a zero denominator yields null, never 0, NaN or an error."""

import json
import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    return F.when(is_finite(column), F.col(column))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Nulls are handled separately because ``least`` and ``greatest`` skip them."""
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high))),
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even to one decimal place."""
    return F.bround(F.try_divide(part * 100, total), 1)


def hinge(value: Column, knot: Column | float, direction: Column | int) -> Column:
    """Return the distance above (direction 1) or below (direction -1) a knot, or 0 on the other side."""
    return F.when(is_finite(value), F.greatest(F.lit(0.0), (value - knot) * direction))


def probability(log_odds: Column) -> Column:
    """Apply the logistic function. Extreme log-odds saturate at 0 or 1."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def predicted_class(score: Column) -> Column:
    """Return the more likely class. A score of exactly 0.5 maps to class 0."""
    return (score > 0.5).cast("int")


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert a share in [0, 1] to a fraction, so that 0.1 becomes exactly 1/10 rather than the nearest double."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(1_000_000)


def floor_share(
    count: Column, numerator: Column | int, denominator: Column | int
) -> Column:
    """Compute ``floor(count * numerator / denominator)`` in integer arithmetic, for non-negative inputs."""
    return F.call_function("div", count * numerator, F.lit(denominator))


def budget_size(
    population: Column, numerator: Column | int, denominator: int = 100
) -> Column:
    """Return how many members a budget covers: its share of the population, rounded down, with a minimum of 1."""
    return F.greatest(floor_share(population, numerator, denominator), F.lit(1))


def double_array(columns: Sequence[str]) -> Column:
    """Combine the given numeric columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing it to Spark in one call rather than one per element as ``lit`` does."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
