"""Measure feature drift between a model's training and scoring populations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import constant_array, double_array
from claimwright.operators.ordering import OrderedFrame
from claimwright.operators.totals import with_default_rows

GROUPS = ("training", "scoring")


def compute_feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute sample sizes, means and the exact Kolmogorov-Smirnov ``distance`` for each feature.

    ``n_outside`` counts the scoring values outside the training range. Members are first counted per distinct value,
    then running totals of those counts are computed in blocks across the cluster.
    """
    training_values, scoring_values = (
        df.select(
            F.lit(group).alias("group"),
            F.posexplode(double_array(features)).alias("place", "value"),
        )
        for group, df in zip(GROUPS, (training, scoring))
    )
    count_exprs = (F.count_if(F.col("group") == group).alias(group) for group in GROUPS)
    counts = (
        training_values.union(scoring_values)
        .groupBy("place", "value")
        .agg(*count_exprs)
    )
    cumulative = (
        OrderedFrame.sort(counts, ["place"], ["value"])
        .with_running_totals(*GROUPS)
        .rows()
    )

    training_cdf, scoring_cdf = (
        F.try_divide(f"{group}_so_far", f"{group}_total") for group in GROUPS
    )
    distance = F.max(F.abs(training_cdf - scoring_cdf))
    is_outside = F.expr(
        "training_so_far = 0 OR training_so_far - training = training_total"
    )
    drift = cumulative.groupBy(
        constant_array(features, "string")[F.col("place")].alias("feature")
    ).agg(
        *(F.sum(group).alias(f"n_{group}") for group in GROUPS),
        *(
            F.try_divide(F.sum(F.col("value") * F.col(group)), F.sum(group)).alias(
                f"{group}_mean"
            )
            for group in GROUPS
        ),
        distance.alias("distance"),
        F.when(
            distance.isNotNull(),
            F.sum(F.when(is_outside, F.col("scoring")).otherwise(0)),
        ).alias("n_outside"),
    )
    return with_default_rows(
        drift, ["feature"], ((name, 0, 0, None, None, None, None) for name in features)
    )
