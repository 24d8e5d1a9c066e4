"""Candidate knots (risk thresholds) for the spline model."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.numeric import constant_array, double_array
from claimwright.operators.quantiles import (
    Quantiles,
    exact_quantiles,
    exact_quantiles_within,
)
from claimwright.sources.tables import create_small_dataframe

N_LEVELS = 7
LOWEST_LEVEL = Fraction(1, 10)
HIGHEST_LEVEL = Fraction(9, 10)

# Maps each feature, in model order, to its knots in ascending order.
Knots = dict[str, list[float]]


def grid_levels(n_levels: int = N_LEVELS) -> list[Fraction]:
    """Return evenly spaced quantile levels from 0.1 to 0.9."""
    if n_levels < 2:
        raise ValueError(f"a knot grid needs at least two levels, not {n_levels}")
    spacing = (HIGHEST_LEVEL - LOWEST_LEVEL) / (n_levels - 1)
    return [LOWEST_LEVEL + index * spacing for index in range(n_levels)]


def _deduplicate_knots(quantiles: Quantiles) -> Knots:
    """Deduplicate and sort quantiles. A feature whose quantiles are all equal, such as a rare flag, gets no knots."""
    return {
        name: sorted(set(values)) if len(set(values)) > 1 else []
        for name, values in quantiles.items()
    }


def find_candidate_knots(
    members: DataFrame, features: Sequence[str], n_levels: int = N_LEVELS
) -> Knots:
    """Return each feature's distinct exact quantiles at the grid levels."""
    return _deduplicate_knots(exact_quantiles(members, features, grid_levels(n_levels)))


def find_knots_by_fold(
    members: DataFrame,
    features: Sequence[str],
    folds: Sequence[int],
    n_levels: int = N_LEVELS,
) -> dict[int, Knots]:
    """Find knots as in ``find_candidate_knots`` with each ``fold`` held out. All folds share the same passes."""
    training_filters = [F.col("fold") != fold for fold in folds]
    quantiles = exact_quantiles_within(
        members, features, grid_levels(n_levels), training_filters
    )
    return dict(zip(folds, map(_deduplicate_knots, quantiles)))


def build_knot_table(spark: SparkSession, knots: Knots) -> DataFrame:
    """Build a DataFrame with one row per feature and knot."""
    rows = (
        (index, feature, knot_no, knot)
        for index, (feature, values) in enumerate(knots.items())
        for knot_no, knot in enumerate(values, start=1)
    )
    return create_small_dataframe(
        spark, rows, "feature_index int, feature string, knot_no int, knot double"
    )


def rates_around_knots(members: DataFrame, knots: Knots) -> DataFrame:
    """Compute the member count and mean ``label`` above each knot, and at or below it.

    Members are binned once per feature by the number of knots their value exceeds. Totals on each side of a knot
    are then summed from these few pre-aggregated bins.
    """
    feature_knots = constant_array(knots.values(), "array<double>")[
        F.col("feature_index")
    ]
    max_knots = max(1, *map(len, knots.values()))
    knots_below = F.expr(
        " + ".join(
            f"if(value > get(knots, {index}), 1, 0)" for index in range(max_knots)
        )
    )
    bins_df = (
        members.select(
            "label",
            F.posexplode(double_array(list(knots))).alias("feature_index", "value"),
        )
        .withColumn("knots", feature_knots)
        .groupBy("feature_index", knots_below.alias("knots_below"))
        .agg(F.count("*").alias("members"), F.sum("label").alias("positives"))
    )
    is_above = F.col("knots_below") > F.col("place")
    n_above, n_rest = (
        F.sum(F.when(side, F.col("members")).otherwise(0))
        for side in (is_above, ~is_above)
    )
    return (
        bins_df.select("*", F.posexplode(feature_knots).alias("place", "knot"))
        .groupBy(
            constant_array(knots, "string")[F.col("feature_index")].alias("feature"),
            (F.col("place") + 1).alias("knot_no"),
            "knot",
        )
        .agg(
            n_above.alias("n_above"),
            n_rest.alias("n_rest"),
            F.try_divide(F.sum(F.when(is_above, F.col("positives"))), n_above).alias(
                "rate_above"
            ),
            F.try_divide(F.sum(F.when(~is_above, F.col("positives"))), n_rest).alias(
                "rate_rest"
            ),
        )
    )
