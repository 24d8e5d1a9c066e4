"""Build the member feature table as of the end of the history year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import (
    sum_cents_sql,
    cents_to_dollars,
    paid_cents,
    reporting_category,
)
from claimwright.functions.members import condition_count, indicator
from claimwright.functions.numeric import is_finite
from claimwright.levels import DEFAULT_LEVELS, EVENT_METRICS, TOTAL_METRICS, Levels
from claimwright.operators.areas import with_area_indices
from claimwright.operators.grouping import aggregate_by
from claimwright.operators.outcomes import (
    HIGH_COST_QUANTILE,
    OUTCOME_CENTS,
    TARGET,
    with_high_cost_label,
    year_cents,
)
from claimwright.operators.utilization import (
    filter_claims,
    join_to_roster,
    usage_aggregates,
)
from claimwright.vocabulary import (
    HISTORY_YEAR,
    MONTHS_PER_YEAR,
    OUTCOME_YEAR,
    PLAN_YEARS,
)

FEATURES = DEFAULT_LEVELS.features


def with_roster_features(
    members: DataFrame, sdoh: DataFrame, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Add the features that do not depend on claims: area indices, condition count, and sex and plan indicators."""
    return with_area_indices(members, sdoh).withColumns(
        {
            "condition_count": condition_count().try_cast("int"),
            "sex_f": indicator("sex", "F"),
            **{
                name: indicator("plan_type", plan)
                for name, plan in zip(levels.plan_features, levels.plans)
            },
        }
    )


def usage_features(
    lines: DataFrame,
    history_year: int,
    *extra_aggs: Column,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Aggregate ``history_year`` utilization features per claimant. ``extra_aggs`` are computed over all lines."""
    in_history = F.col("plan_year") == history_year
    history_cols = {
        "cents": F.when(in_history, paid_cents()),
        "category": F.when(in_history, reporting_category()),
    }
    flags = {
        f"in_category_{index}": F.col("service_category") == name
        for index, name in enumerate(levels.categories)
    }
    return aggregate_by(
        lines,
        ["member_id"],
        *usage_aggregates(*TOTAL_METRICS, prefix="y1_"),
        *(
            cents_to_dollars(F.expr(sum_cents_sql(flag))).alias(name)
            for name, flag in zip(levels.category_features, flags)
        ),
        *usage_aggregates(*EVENT_METRICS, prefix="y1_"),
        *extra_aggs,
        derived=history_cols | flags,
    )


def unlabeled_features(
    members: DataFrame,
    claims: DataFrame,
    sdoh: DataFrame,
    history_year: int = HISTORY_YEAR,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Build scoring features for every member, reading only history-year claims."""
    usage = usage_features(
        filter_claims(claims, history_year), history_year, levels=levels
    )
    return with_roster_features(join_to_roster(members, usage), sdoh, levels).select(
        "member_id", *levels.features
    )


def aggregate_by_claimant(
    claims: DataFrame, *extra_aggs: Column, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Compute history-year features, outcome-year cents and ``extra_aggs`` per claimant in a single aggregation."""
    lines = claims.filter(F.col("plan_year").isin(*PLAN_YEARS))
    return usage_features(
        lines, HISTORY_YEAR, year_cents(OUTCOME_YEAR), *extra_aggs, levels=levels
    )


def build_features_from_aggregates(
    members: DataFrame,
    claimant_aggregates: DataFrame,
    sdoh: DataFrame,
    quantile: float = HIGH_COST_QUANTILE,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Build the same table as ``build_labeled_features`` from precomputed ``aggregate_by_claimant`` output."""
    usage = claimant_aggregates.select(
        "member_id", *levels.usage_features, OUTCOME_CENTS
    )
    features = with_roster_features(join_to_roster(members, usage), sdoh, levels)
    labeled = with_high_cost_label(
        features.select("member_id", *levels.features, OUTCOME_CENTS), quantile
    )
    return labeled.drop(OUTCOME_CENTS, "threshold")


def build_labeled_features(
    members: DataFrame,
    claims: DataFrame,
    sdoh: DataFrame,
    quantile: float = HIGH_COST_QUANTILE,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Build the features, outcome and label for every member.

    To prevent target leakage, features use only the history year and the label uses only the outcome year.
    """
    return build_features_from_aggregates(
        members, aggregate_by_claimant(claims, levels=levels), sdoh, quantile, levels
    )


def next_year_features(
    members: DataFrame,
    claims: DataFrame,
    sdoh: DataFrame,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Build features with the outcome year as history, incrementing ages by one and assuming full-year enrollment."""
    aged = members.withColumns(
        {
            "age": F.col("age").cast("bigint") + 1,
            "months_enrolled_y1": F.lit(MONTHS_PER_YEAR),
        }
    )
    return unlabeled_features(aged, claims, sdoh, OUTCOME_YEAR, levels)


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Check that all features are finite. Null, NaN and infinity propagate through a sum, so one check suffices."""
    return F.coalesce(
        is_finite(F.expr(" + ".join(["0D", *(f"`{name}`" for name in features)]))),
        F.lit(False),
    )


def filter_complete_members(
    labeled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the ID, features and ``label`` for training, dropping members with null or non-finite features."""
    return labeled.filter(is_complete(features)).select(
        "member_id", *features, F.col(TARGET).alias("label")
    )
