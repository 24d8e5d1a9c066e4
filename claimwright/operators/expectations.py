"""Rule-based estimates of cost, claim volume and chronic condition prevalence, with actual-to-expected comparisons."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import cents_to_dollars
from claimwright.functions.members import has_condition
from claimwright.functions.numeric import clip, finite_or_null
from claimwright.operators.areas import with_area_indices
from claimwright.operators.outcomes import OUTCOME_CENTS, with_yearly_cents
from claimwright.vocabulary import (
    HISTORY_YEAR,
    MONTHS_PER_YEAR,
    OUTCOME_YEAR,
    PLAN_YEARS,
)

# Annual cost in dollars: a base that rises with each year of age above 40, times a multiplier per
# condition, times a loading for area deprivation.
BASE_COST = 1200
COST_PER_YEAR_OF_AGE = 45
COST_AGE_THRESHOLD = 40
COST_MULTIPLIERS = {
    "diabetes": 1.9,
    "chf": 3.2,
    "copd": 2.4,
    "ckd": 2.8,
    "depression": 1.5,
    "hypertension": 1.3,
}
DEPRIVATION_LOADING = 0.6

# Claim volume: dollars per line, and the minimum and maximum expected lines per member per year.
COST_PER_LINE = 900
LINES_RANGE = (0.5, 60)

# Prevalence: a base rate per condition, scaled from 0.4 at age 20 to 2.0 at age 90, capped at MAX_PREVALENCE.
BASE_PREVALENCE = {
    "diabetes": 0.12,
    "chf": 0.04,
    "copd": 0.06,
    "ckd": 0.05,
    "depression": 0.15,
    "hypertension": 0.30,
}
PREVALENCE_AGES = (20, 90)
PREVALENCE_SCALE = (0.4, 2.0)
MAX_PREVALENCE = 0.85


def with_expected_cost(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Add ``expected_cost`` and its three factors. The cost is null if the age or deprivation index is missing."""
    years_over_threshold = clip(
        F.col("age").cast("double") - COST_AGE_THRESHOLD, 0, math.inf
    )
    multipliers = (
        F.when(has_condition(name), factor).otherwise(1.0)
        for name, factor in COST_MULTIPLIERS.items()
    )
    factors = {
        "base_cost": BASE_COST + COST_PER_YEAR_OF_AGE * years_over_threshold,
        "condition_factor": math.prod(multipliers),
        "area_factor": 1 + DEPRIVATION_LOADING * finite_or_null("adi_proxy"),
    }
    enriched = with_area_indices(members, sdoh)
    return enriched.withColumns(factors).withColumn(
        "expected_cost", math.prod(map(F.col, factors))
    )


def expected_usage(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Estimate spend and claim lines per member and plan year. The history year is prorated by enrollment."""
    annual = F.col("expected_cost")
    prorated = annual * F.col("months_enrolled_y1") / MONTHS_PER_YEAR
    return (
        with_expected_cost(members, sdoh)
        .withColumn("plan_year", F.explode(F.lit(list(PLAN_YEARS))))
        .withColumn(
            "expected_paid",
            F.when(F.col("plan_year") == HISTORY_YEAR, prorated).otherwise(annual),
        )
        .withColumn(
            "expected_lines", clip(F.col("expected_paid") / COST_PER_LINE, *LINES_RANGE)
        )
        .select("member_id", "plan_year", "expected_paid", "expected_lines")
    )


def condition_probabilities(members: DataFrame) -> DataFrame:
    """Return one row per member and condition with the age-based probability and the recorded flag."""
    (min_age, max_age), (min_scale, max_scale) = PREVALENCE_AGES, PREVALENCE_SCALE
    normalized_age = clip(
        (F.col("age").cast("double") - min_age) / (max_age - min_age), 0, 1
    )
    conditions = (
        F.struct(
            F.lit(name).alias("condition_name"),
            F.lit(base).alias("base"),
            F.col(f"cond_{name}").alias("recorded_flag"),
        )
        for name, base in BASE_PREVALENCE.items()
    )
    return (
        members.withColumn(
            "age_scale", min_scale + (max_scale - min_scale) * normalized_age
        )
        .select("member_id", "zip3", "age_scale", F.inline(F.array(*conditions)))
        .withColumn(
            "probability", clip(F.col("base") * F.col("age_scale"), 0, MAX_PREVALENCE)
        )
        .select("member_id", "zip3", "condition_name", "probability", "recorded_flag")
    )


def cost_against_expectation(
    members: DataFrame, claims: DataFrame, sdoh: DataFrame
) -> DataFrame:
    """Compare actual and expected outcome-year spend per plan and area, excluding members with no expected cost."""
    member_estimates = with_expected_cost(members, sdoh).filter(
        F.col("expected_cost").isNotNull()
    )
    return (
        with_yearly_cents(member_estimates, claims, OUTCOME_YEAR)
        .groupBy("plan_type", "zip3")
        .agg(
            F.count("*").alias("n_members"),
            F.sum("expected_cost").alias("expected_paid"),
            cents_to_dollars(F.sum(OUTCOME_CENTS)).alias("actual_paid"),
        )
        .withColumn("actual_to_expected", F.try_divide("actual_paid", "expected_paid"))
    )


def actual_vs_expected_prevalence(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Compare observed and age-based expected cases per area and condition, adding the area's deprivation index."""
    cases = (
        condition_probabilities(members)
        .dropna(subset=["probability", "recorded_flag"])
        .groupBy("zip3", "condition_name")
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(F.col("recorded_flag") == 1).alias("observed"),
            F.sum("probability").alias("expected"),
        )
        .withColumn("observed_to_expected", F.try_divide("observed", "expected"))
    )
    return with_area_indices(cases, sdoh.select("zip3", "adi_proxy"))
