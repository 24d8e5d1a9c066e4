"""Distributed aggregation passes over a numeric table that return fixed-size sums.

Model fitting reads member data only through these passes. The size of the result collected to the driver depends
on the number of model terms, not on the number of rows.
"""

import math
import pickle
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import double_array
from claimwright.models import kernels

cloudpickle.register_pickle_by_value(kernels)

# Approximate maximum number of partial sums merged at each node of the tree aggregation.
FAN_IN = 64


def pack_blocks(df: DataFrame, pack_fn: Callable = kernels.pickled_matrices) -> RDD:
    """Convert Arrow batches to an RDD of NumPy blocks with ``pack_fn``. Once cached, passes need no conversion."""
    return df.mapInArrow(pack_fn, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def sum_statistic(
    blocks: RDD, statistic: kernels.Statistic, size: int, add: kernels.Combiner = np.add
) -> np.ndarray:
    """Sum a statistic vector of length ``size`` over the blocks returned by ``pack_blocks``."""
    sum_partition = partial(kernels.sum_parts, add)
    partial_sums = blocks.map(statistic).mapPartitions(sum_partition)
    n_partitions = blocks.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapPartitions(
            sum_partition
        )
    return reduce(add, partial_sums.collect(), np.zeros(size))


class StatisticRequest(NamedTuple):
    """A statistic of (features, labels) with length ``size``, summed over all rows outside the held-out fold."""

    statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
    size: int
    held_out_fold: int | None = None


class TrainingData:
    """Feature rows with no missing values, a 0/1 label and an optional fold.

    Use as a context manager to cache the rows across passes.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str = "label",
        fold: str | None = None,
    ):
        self.frame = df
        self.features = tuple(features)
        self.label = label
        self.fold = fold
        folds_df = df if fold else df.withColumn("_fold", F.lit(0))
        self._blocks = pack_blocks(
            folds_df.select(
                double_array([*features, label, fold or "_fold"]).alias("row")
            )
        )

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def sum(
        self, requests: Sequence[StatisticRequest], add: kernels.Combiner = np.add
    ) -> list[np.ndarray]:
        """Compute all requested statistics in a single pass."""
        statistic = partial(
            kernels.per_training_set,
            [(req.held_out_fold, req.statistic) for req in requests],
        )
        end_offsets = np.cumsum([req.size for req in requests])
        return np.split(
            sum_statistic(self._blocks, statistic, end_offsets[-1], add),
            end_offsets[:-1],
        )
