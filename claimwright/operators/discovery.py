"""Discover features from the plans and service categories present in a payer's data.

``discover_levels`` collects these categorical levels for the models, which need one column per level. For
high-cardinality data, ``discover_features`` keeps the levels in a DataFrame and returns the features in long format.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import PAID_CENTS, sum_cents_sql, cents_to_dollars
from claimwright.functions.numeric import constant_array, double_array
from claimwright.levels import CATEGORY_PREFIX, PLAN_PREFIX, Levels
from claimwright.operators.features import FEATURES, unlabeled_features
from claimwright.operators.joins import lookup_join
from claimwright.operators.ordering import OrderedFrame
from claimwright.operators.utilization import filter_claims
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.workspace import materialize
from claimwright.vocabulary import HISTORY_YEAR

COMMON_FEATURES = tuple(
    name for name in FEATURES if not name.startswith((CATEGORY_PREFIX, PLAN_PREFIX))
)
FIRST_CATEGORY_INDEX = next(
    index for index, name in enumerate(FEATURES) if name.startswith(CATEGORY_PREFIX)
)

# Levels can be thousands of characters long, so use a lower broadcast row limit than the default.
MAX_BROADCAST_LEVELS = 10_000

# The models are dense, and training cost is quadratic in the number of features.
MAX_LEVELS = 300


class DiscoveredFeatures(NamedTuple):
    """``names(feature_index, feature)`` and ``values(member_id, feature_index, feature, value)``, omitting zeros."""

    names: DataFrame
    values: DataFrame


def discover_levels(
    members: DataFrame, claims: DataFrame, max_levels: int = MAX_LEVELS
) -> Levels:
    """Collect the same levels as ``discover_features``, including rare ones, for use with any estimator.

    Raises ``ValueError`` if there are more than ``max_levels``.
    """
    plans = members.select(
        F.lit("plans").alias("kind"), F.col("plan_type").alias("level")
    )
    levels = (
        plans.union(
            _history_lines(claims).select(F.lit("categories"), "service_category")
        )
        .dropna()
        .distinct()
    )
    rows = levels.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        counts = " and ".join(
            f"{count} {kind}"
            for kind, count in sorted(levels.groupBy("kind").count().collect())
        )
        raise ValueError(
            f"the data has {counts}, but at most {max_levels} levels can have a feature each; "
            "raise that limit, or see distinct_segments and list the ones that matter"
        )
    return Levels(
        *(
            tuple(sorted(row.level for row in rows if row.kind == kind))
            for kind in ("plans", "categories")
        )
    )


def discover_features(
    members: DataFrame, claims: DataFrame, sdoh: DataFrame
) -> DiscoveredFeatures:
    """Build member features with spend per history-year category and an indicator per plan, levels in byte order."""
    lines = _history_lines(claims)
    paid = cents_to_dollars(F.expr(sum_cents_sql(cents=PAID_CENTS))).alias("value")
    spend = materialize(
        lines.groupBy("member_id", F.col("service_category").alias("level")).agg(paid)
    )
    enrollment = members.select(
        "member_id", F.col("plan_type").alias("level"), F.lit(1.0).alias("value")
    ).dropna()

    categories = _index_levels(spend, CATEGORY_PREFIX, FIRST_CATEGORY_INDEX)
    n_categories = categories.count()
    plans = _index_levels(enrollment, PLAN_PREFIX, len(COMMON_FEATURES) + n_categories)
    indexes = [
        pos + n_categories * (pos >= FIRST_CATEGORY_INDEX)
        for pos in range(len(COMMON_FEATURES))
    ]
    common_names = create_small_dataframe(
        members.sparkSession,
        zip(indexes, COMMON_FEATURES),
        "feature_index int, feature string",
    )
    level_names = categories.union(plans).drop("level")

    common = unlabeled_features(members, claims, sdoh).select(
        "member_id", F.posexplode(double_array(COMMON_FEATURES))
    )
    values = common.select(
        "member_id",
        constant_array(indexes, "int")[F.col("pos")].alias("feature_index"),
        constant_array(COMMON_FEATURES, "string")[F.col("pos")].alias("feature"),
        F.col("col").alias("value"),
    )
    for df, lookup in [
        (spend.join(members, "member_id", "left_semi"), categories),
        (enrollment, plans),
    ]:
        values = values.unionByName(
            lookup_join(df, lookup, ["level"], "inner", MAX_BROADCAST_LEVELS).drop(
                "level"
            )
        )
    return DiscoveredFeatures(
        common_names.unionByName(level_names),
        values.filter(~F.col("value").eqNullSafe(0)),
    )


def _history_lines(claims: DataFrame) -> DataFrame:
    return filter_claims(claims, HISTORY_YEAR).dropna(
        subset=["member_id", "service_category"]
    )


def _index_levels(df: DataFrame, prefix: str, first_index: int) -> DataFrame:
    ranked = (
        OrderedFrame.sort(df.select("level").distinct(), [], ["level"])
        .with_rank()
        .rows()
    )
    index = (F.col("rank") - 1 + first_index).cast("int")
    return ranked.select(
        "level",
        index.alias("feature_index"),
        F.concat(F.lit(prefix), "level").alias("feature"),
    )
