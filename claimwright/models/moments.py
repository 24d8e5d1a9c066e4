"""Means, standard deviations and correlations of feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import double_array
from claimwright.models import kernels
from claimwright.models.passes import pack_blocks, sum_statistic
from claimwright.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Moments:
    """Row count and per-column mean and population standard deviation (exactly 0 for a constant column)."""

    n_rows: int
    mean: dict[str, float]
    deviation: dict[str, float]

    def scale(self, column: str) -> float:
        """Return the standardization divisor: the standard deviation, or 1 for a constant column."""
        return self.deviation[column] or 1.0


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the columns in a single aggregation. Values must be finite."""
    is_constant = F.min("value") == F.max("value")
    rows = (
        df.select(F.posexplode(double_array(columns)).alias("column_no", "value"))
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("deviation"),
        )
        .collect()
    )
    means = dict.fromkeys(columns, 0.0)
    stddevs = dict.fromkeys(columns, 0.0)
    for row in rows:
        means[columns[row.column_no]], stddevs[columns[row.column_no]] = (
            row.mean,
            row.deviation,
        )
    return Moments(rows[0].n_rows if rows else 0, means, stddevs)


def standardized(df: DataFrame, moments: Moments) -> DataFrame:
    """Replace each column in ``moments`` with its z-score."""
    return df.withColumns(
        {
            name: (F.col(name) - mean) / moments.scale(name)
            for name, mean in moments.mean.items()
        }
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each unique pair of columns, or null if either column is constant.

    Values are centered before multiplication to avoid losing precision when the mean is large.
    """
    moments = compute_moments(df, columns)
    blocks = pack_blocks(df.select(double_array(columns)))
    statistic = partial(
        kernels.centered_products, np.array(list(moments.mean.values()))
    )
    products = sum_statistic(blocks, statistic, len(columns) ** 2).reshape(
        len(columns), -1
    )

    def correlation(i: int, j: int) -> float | None:
        if not (moments.deviation[columns[i]] and moments.deviation[columns[j]]):
            return None
        return float(
            np.clip(
                products[i, j] / (np.sqrt(products[i, i]) * np.sqrt(products[j, j])),
                -1,
                1,
            )
        )

    return create_small_dataframe(
        df.sparkSession,
        (
            (columns[i], columns[j], moments.n_rows, correlation(i, j))
            for i, j in combinations(range(len(columns)), 2)
        ),
        "variable_a string, variable_b string, n_members bigint, correlation double",
    )
