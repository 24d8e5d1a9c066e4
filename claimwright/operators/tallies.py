"""Partial aggregates of claim lines, one row per claimant, for incremental feature updates.

Features such as a mean cannot be updated from their value alone. Partial aggregates hold exact sums, counts and
maxima, so batches can be merged in any order and yield the same features as a full recomputation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import cents_to_dollars, reporting_category
from claimwright.levels import DEFAULT_LEVELS, EVENT_METRICS, Levels
from claimwright.operators.utilization import usage_aggregates

_COUNT_COLUMNS = ("claim_count", *EVENT_METRICS)
_MAX_PAID_COLUMN = "largest_paid"


def compute_usage_partials(
    claim_lines: DataFrame, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Compute per-member partial aggregates for one year's claim lines, excluding null member IDs."""
    paid = F.col("paid_amount")
    category = F.col("service_category")
    return (
        claim_lines.filter(F.col("member_id").isNotNull())
        .withColumn("category", reporting_category())
        .groupBy("member_id")
        .agg(
            F.sum(paid).alias("paid"),
            F.count(paid).alias("n_priced"),
            F.max(paid).alias(_MAX_PAID_COLUMN),
            *usage_aggregates(*_COUNT_COLUMNS),
            *(
                F.sum(F.when(category == name, paid)).alias(f"paid_{i}")
                for i, name in enumerate(levels.categories)
            ),
        )
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per claimant, preserving column names and types."""
    merge_exprs = (
        (F.max if name == _MAX_PAID_COLUMN else F.sum)(name).cast(dtype).alias(name)
        for name, dtype in tallies.drop("member_id").dtypes
    )
    return tallies.groupBy("member_id").agg(*merge_exprs)


def build_features_from_partials(
    tallies: DataFrame, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Build ``usage_features`` from merged partial aggregates, which must be computed with the same ``levels``."""

    def to_cents(name: str) -> Column:
        return (F.col(name) * 100).cast("double")

    features = {
        "y1_total_paid": cents_to_dollars(to_cents("paid")),
        "y1_avg_claim": F.zeroifnull(
            F.try_divide(to_cents("paid"), 100 * F.col("n_priced"))
        ),
        "y1_max_claim": cents_to_dollars(to_cents(_MAX_PAID_COLUMN)),
        **{f"y1_{name}": F.col(name) for name in _COUNT_COLUMNS},
        **{
            name: cents_to_dollars(to_cents(f"paid_{i}"))
            for i, name in enumerate(levels.category_features)
        },
    }
    return tallies.select(
        "member_id", *(features[name].alias(name) for name in levels.usage_features)
    )
