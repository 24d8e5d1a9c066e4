"""Gradient-boosted tree risk model.

The algorithm follows MLlib's ``GBTClassifier``: the first tree fits labels encoded as -1 and 1 with weight 1, and
each later tree fits the negative gradient of the log loss. MLlib iterates over every row and feature at each level
of each tree, so it is used only for small training sets. For larger ones, ``tree_search`` builds histograms from
blocks of packed rows. The two implementations differ in row subsampling and bin edges.
"""

import math
import random
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWritable, MLReadable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.numeric import double_array, predicted_class, probability
from claimwright.levels import display_name
from claimwright.models.base import RiskEstimator
from claimwright.models.tree_kernels import (
    Node,
    Tree,
    is_drawn,
    make_log_odds_predictor,
)
from claimwright.models.tree_search import BinnedRows, grow_tree
from claimwright.operators.features import is_complete
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.workspace import materialize, new_scratch_path
from claimwright.vocabulary import SEED

# Default hyperparameters: number of trees, maximum depth, learning rate and per-tree subsampling rate.
N_TREES = 300
MAX_DEPTH = 3
LEARNING_RATE = 0.05
ROW_SHARE = 0.8

N_REPORTED_FEATURES = 15

# Up to this row count, task startup overhead dominates the cost of a tree level in either implementation.
MAX_MLLIB_ROWS = 100_000

# MLlib samples per partition, so the partition count must depend only on the row count, not on the cluster.
MIN_ROWS_PER_TASK, MAX_SMALL_TASKS = 10_000, 8

# MLlib checkpoints its intermediate predictions to the shared directory at this interval.
TREES_PER_CHECKPOINT = 10


class BoostedTreesModel(Model, HasInputCols, MLReadable, DefaultParamsWritable):
    """A fitted tree ensemble. The trees and input features are persisted as params."""

    treeList = Param(
        Params._dummy(), "treeList", "the nodes of each tree, the root first"
    )

    def __init__(self, features: Sequence[str] = (), trees: Sequence[Tree] = ()):
        super().__init__()
        self._set(inputCols=list(features), treeList=list(trees))

    @property
    def trees(self) -> list[Tree]:
        return [
            [Node(*node) for node in tree] for tree in self.getOrDefault(self.treeList)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getInputCols()
        log_odds = F.arrow_udf(make_log_odds_predictor(self.trees), "double")(
            double_array(features)
        )
        scored_df = dataset.withColumn(
            "score", F.when(is_complete(features), probability(log_odds))
        )
        return scored_df.withColumn("predicted", predicted_class(F.col("score")))

    def top_features(
        self, spark: SparkSession, count: int = N_REPORTED_FEATURES
    ) -> list[tuple[str, float]]:
        """Return the most important features by normalized split gain, breaking ties by feature order.

        Gains are scaled by tree weight. MLlib's ``featureImportances`` ignores tree weights and therefore
        understates the first tree, which has weight 1 and contains the strongest splits.
        """
        gains = [0.0] * len(self.getInputCols())
        for split in (
            node for tree in self.trees for node in tree if node.feature is not None
        ):
            gains[split.feature] += split.gain
        total_gain = sum(gains) or 1.0
        importances = (
            (display_name(name), gain / total_gain)
            for name, gain in zip(self.getInputCols(), gains)
        )
        return sorted(importances, key=lambda entry: -entry[1])[:count]

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TreesReader(cls)


def build_importance_table(
    spark: SparkSession, top_features: Sequence[tuple[str, float]]
) -> DataFrame:
    """Convert a model's ``top_features`` to a DataFrame with 1-based ranks."""
    rows = ((rank, *entry) for rank, entry in enumerate(top_features, start=1))
    return create_small_dataframe(
        spark, rows, "rank int, feature string, importance double"
    ).coalesce(1)


class _TreesReader(DefaultParamsReader):
    """Reader that also supports legacy models, which store their trees in a subdirectory in MLlib format."""

    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        if model.trees:
            return model
        weights = GBTClassificationModel.load(f"{path}/trees").treeWeights
        return model._set(
            treeList=_load_mllib_trees(self.sparkSession, f"{path}/trees", weights)
        )


def _load_mllib_trees(
    spark: SparkSession, folder: str, weights: Sequence[float]
) -> list[Tree]:
    """Load the trees of a saved MLlib model, scaling node values and gains by tree weight."""
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    trees = [[] for _ in weights]
    for row in nodes_df.orderBy("treeID", "id").collect():
        weight, split = weights[row.treeID], ()
        if row.leftChild >= 0:
            [threshold], gain = (
                row.split.leftCategoriesOrThreshold,
                weight * row.impurityStats[0] * row.gain,
            )
            split = (
                row.split.featureIndex,
                threshold,
                row.leftChild,
                row.rightChild,
                gain,
            )
        trees[row.treeID].append(Node(weight * row.prediction, *split))
    return trees


class BoostedTrees(RiskEstimator, HasMaxIter, HasStepSize, HasSeed):
    """Gradient-boosted tree estimator that minimizes log loss on unscaled features."""

    idCol = Param(
        Params._dummy(),
        "idCol",
        "the column that identifies a row",
        TypeConverters.toString,
    )
    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "the most splits from root to leaf",
        TypeConverters.toInt,
    )
    rowShare = Param(
        Params._dummy(),
        "rowShare",
        "the share of rows drawn for each tree",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(
            maxIter=N_TREES,
            maxDepth=MAX_DEPTH,
            stepSize=LEARNING_RATE,
            rowShare=ROW_SHARE,
        )
        self._setDefault(idCol="member_id", seed=SEED)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        train_df = self._usable_rows(dataset)
        n_rows = train_df.count()
        if not n_rows:
            raise ValueError(
                "boosted trees need at least one training row with a label and finite features"
            )
        fit_trees = (
            self._grow_by_mllib
            if n_rows <= MAX_MLLIB_ROWS
            else self._grow_from_histograms
        )
        return BoostedTreesModel(self.getInputCols(), fit_trees(train_df, n_rows))

    def _grow_by_mllib(self, train_df: DataFrame, n_rows: int) -> list[Tree]:
        classifier = GBTClassifier(
            featuresCol="_features",
            labelCol=self.getLabelCol(),
            maxIter=self.getMaxIter(),
            maxDepth=self.getOrDefault(self.maxDepth),
            stepSize=self.getStepSize(),
            subsamplingRate=self.getOrDefault(self.rowShare),
            seed=self.getSeed(),
            checkpointInterval=TREES_PER_CHECKPOINT,
        )
        n_tasks = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), MAX_SMALL_TASKS)
        id_col = self.getOrDefault(self.idCol)
        feature_vector = array_to_vector(double_array(self.getInputCols())).alias(
            "_features"
        )
        # MLlib samples rows by position, so sort by ID to make sampling deterministic.
        sorted_df = train_df.repartition(n_tasks, id_col).sortWithinPartitions(id_col)
        mllib_model = classifier.fit(
            materialize(sorted_df.select(self.getLabelCol(), feature_vector))
        )
        model_path = new_scratch_path(train_df.sparkSession)
        mllib_model.save(model_path)
        return _load_mllib_trees(
            train_df.sparkSession, model_path, mllib_model.treeWeights
        )

    def _grow_from_histograms(self, train_df: DataFrame, n_rows: int) -> list[Tree]:
        features = self.getInputCols()
        id_col = self.getOrDefault(self.idCol)
        depth = self.getOrDefault(self.maxDepth)
        fraction = self.getOrDefault(self.rowShare)
        step = self.getStepSize()
        if (
            self.getMaxIter() < 1
            or depth < 0
            or not (0 < fraction <= 1 and 0 < step <= 1)
        ):
            raise ValueError(
                "boosted trees need maxIter >= 1, maxDepth >= 0, and rowShare and stepSize in (0, 1]"
            )
        rng = random.Random(self.getSeed())
        with BinnedRows(
            train_df, n_rows, features, self.getLabelCol(), id_col, self.getSeed()
        ) as binned_rows:
            for tree_index in range(self.getMaxIter()):
                sampler = partial(
                    is_drawn, rng.getrandbits(32) | 1, rng.getrandbits(32), fraction
                )
                binned_rows.add(
                    grow_tree(binned_rows, sampler, depth, step if tree_index else 1.0)
                )
        return binned_rows.trees
