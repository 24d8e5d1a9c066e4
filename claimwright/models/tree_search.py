"""Regression tree training with distributed histogram aggregation over binned rows.

Each tree level takes one pass over all training rows, which are cached at about 30 bytes each. The size of the
result collected to the driver depends on the number of features and bins, not on the number of rows.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numeric import double_array
from claimwright.models import tree_kernels
from claimwright.models.passes import FAN_IN, pack_blocks
from claimwright.models.tree_kernels import RESIDUAL_UNIT, Bins, Node, Path, Tree
from claimwright.sources.workspace import get_shared_folder

cloudpickle.register_pickle_by_value(tree_kernels)

# As in MLlib, the row sample is used only to compute bin edges. Every row is binned and counted.
N_BINS = 32
N_EDGE_ROWS = 10_000

# Use few tasks for a small training set, because task startup overhead dominates the cost of a pass.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 4_000_000

# Refresh the cached margins after this many trees. Passes in between apply the pending trees on the fly.
TREES_PER_UPDATE = 6
UPDATES_PER_CHECKPOINT = 17

# PySpark compresses a serialized cache, and decompressing it each pass costs about as much as building the histograms.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds for roughly equal-frequency bins. A frequent value occupies only one bin."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_indices = np.arange(len(distinct) - 1)
    if len(distinct) > N_BINS:
        cum_counts = np.cumsum(counts)
        n_binned = 0
        ends = []
        for bins_left in range(N_BINS, 1, -1):
            ends.append(
                min(
                    cum_counts.searchsorted(
                        n_binned + (len(values) - n_binned) / bins_left
                    ),
                    edge_indices[-1],
                )
            )
            n_binned = cum_counts[ends[-1]]
        edge_indices = np.array(ends)
    return np.unique(distinct[edge_indices] / 2 + distinct[edge_indices + 1] / 2)


class BinnedRows:
    """Binned training rows (no missing values, 0/1 label) and the ``trees`` fitted so far. Use as a context manager."""

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        features: Sequence[str],
        label: str,
        id_col: str,
        seed: int,
    ):
        spark = df.sparkSession
        values = double_array(features)
        labels = F.col(label).cast("int")
        # Sample by a hash of the row contents, so trees are independent of row order and cluster configuration.
        key = F.xxhash64(F.lit(seed).cast("bigint"), id_col, values, labels)
        keyed_df = df.select(
            values.alias("values"), key.alias("key"), labels.alias("label")
        )
        self.bins = Bins(
            [
                compute_bin_edges(column)
                for column in _sample_for_binning(keyed_df, n_rows)
            ]
        )
        self.trees: list[Tree] = []

        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = min(
            math.ceil(n_rows / MIN_ROWS_PER_TASK),
            n_cores * math.ceil(n_rows / MAX_ROWS_PER_TASK / n_cores),
        )
        get_shared_folder(spark)
        self._blocks = pack_blocks(
            keyed_df.repartition(n_tasks, "key"),
            partial(tree_kernels.binned_blocks, self.bins),
        )
        self._sum_depth = max(1, math.ceil(math.log(n_tasks, FAN_IN)))
        self._n_cached_trees = 0
        self._cached: list[RDD] = []

    def __enter__(self) -> Self:
        self._cache(self._blocks)
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def add(self, tree: Tree) -> None:
        self.trees.append(tree)
        if len(self.trees) % TREES_PER_UPDATE == 0:
            self._cache(
                self._blocks.map(
                    partial(tree_kernels.advanced, self.bins, self._latest_trees())
                )
            )

    def histograms(self, paths: Sequence[Path], sampler: Callable) -> np.ndarray:
        """Compute the count and residual sum of the sampled rows by node, feature and bin in a single pass."""
        gradient_fn = partial(
            tree_kernels.loss_residuals, self.bins, self._latest_trees()
        )
        residual_fn = gradient_fn if self.trees else tree_kernels.label_residuals
        statistic = partial(
            tree_kernels.node_histograms, self.bins, paths, sampler, residual_fn
        )
        totals = self._blocks.mapPartitions(statistic).treeReduce(
            np.add, self._sum_depth
        )
        self._release(keep=1)
        return totals

    def _latest_trees(self) -> list[Tree]:
        return self.trees[self._n_cached_trees :]

    def _cache(self, blocks: RDD) -> None:
        """Persist ``blocks``. The previous RDD stays cached until the next pass has materialized the new one."""
        self._blocks, self._n_cached_trees = blocks.persist(CACHE_LEVEL), len(
            self.trees
        )
        self._cached.append(blocks)
        if len(self.trees) % (TREES_PER_UPDATE * UPDATES_PER_CHECKPOINT) == 0:
            blocks.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _sample_for_binning(df: DataFrame, n_rows: int) -> np.ndarray:
    """Sample about ``N_EDGE_ROWS`` distinct rows and return their feature matrix.

    Duplicate rows share a key, so the sampling rate is increased if too few distinct rows are found.
    """
    key_cutoff = N_EDGE_ROWS
    while True:
        sample = (
            df.filter(F.pmod("key", F.lit(n_rows)) < key_cutoff).distinct().toArrow()
        )
        if key_cutoff >= n_rows or 2 * len(sample) >= N_EDGE_ROWS:
            return tree_kernels.to_feature_matrix(sample["values"].combine_chunks())
        key_cutoff *= 4


def grow_tree(
    data: BinnedRows, sampler: Callable, max_depth: int, weight: float
) -> Tree:
    """Fit a greedy least-squares tree to the sampled rows' residuals, scaling values and gains by ``weight``.

    Uses histogram subtraction: only the smaller child of a split is aggregated, and its sibling's histogram is
    derived from the parent's.
    """

    def make_leaf(totals: np.ndarray) -> Node:
        return Node(float(weight * RESIDUAL_UNIT * totals[1] / max(totals[0], 1)))

    [root_histogram] = data.histograms([()], sampler)
    tree = [make_leaf(root_histogram[0].sum(axis=0))]
    level = [(0, (), root_histogram)]
    for depth in range(1, max_depth + 1):
        splits = []
        for node_id, path, histogram in level:
            gain, feature, split_bin, left, right = _find_best_split(histogram)
            if gain > 0:
                threshold, left_id = float(
                    data.bins.thresholds[feature][split_bin]
                ), len(tree)
                tree[node_id] = Node(
                    tree[node_id].value,
                    feature,
                    threshold,
                    left_id,
                    left_id + 1,
                    weight * gain,
                )
                tree += [make_leaf(left), make_leaf(right)]
                smaller_first = (False, True) if left[0] <= right[0] else (True, False)
                children = (
                    (left_id + is_above, (*path, (feature, threshold, is_above)))
                    for is_above in smaller_first
                )
                splits.append((*children, histogram))
        if depth == max_depth or not splits:
            break
        child_histograms = data.histograms([path for (_, path), *_ in splits], sampler)
        level = []
        for (smaller, larger, parent_histogram), histogram in zip(
            splits, child_histograms
        ):
            level += [(*smaller, histogram), (*larger, parent_histogram - histogram)]
    return tree


def _find_best_split(
    histogram: np.ndarray,
) -> tuple[float, int, int, np.ndarray, np.ndarray]:
    """Return the best split's squared error reduction, feature, last left bin, and left and right totals."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    n_left = left[..., 0].astype(float)
    n_right = right[..., 0].astype(float)
    mean_diff = RESIDUAL_UNIT * (
        left[..., 1] / np.maximum(n_left, 1) - right[..., 1] / np.maximum(n_right, 1)
    )
    gains = mean_diff**2 * (n_left * n_right) / np.maximum(n_left + n_right, 1)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains[best]), int(best[0]), int(best[1]), left[best], right[best]
