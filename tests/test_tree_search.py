"""Test that histogram-based split search builds the same trees as MLlib given the same rows and bins."""

import pickle
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from claimwright.models import boosting, tree_kernels
from claimwright.models.boosting import BoostedTrees, BoostedTreesModel
from claimwright.models.tree_kernels import RESIDUAL_UNIT, Bins, Node
from claimwright.models.tree_search import (
    N_BINS,
    TREES_PER_UPDATE,
    BinnedRows,
    compute_bin_edges,
)

FEATURE_NAMES = ["a", "b", "c", "d"]
STUMP = [Node(0.0, 0, 0.5, 1, 2), Node(-0.3), Node(0.2)]


@pytest.fixture(scope="module")
def members(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, {size}), {size}) AS {name}"
        for name, size in zip(FEATURE_NAMES, (2, 7, 20, 31))
    ]
    label_expr = "int(pmod(hash(id), 100) < 10 + 2 * a * b + c + abs(d - 12)) AS label"
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS member_id", *feature_exprs, label_expr
    )
    return VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform(df)


@pytest.fixture(scope="module")
def by_mllib(members):
    return GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.05).fit(members)


def assert_same_scores(model, mllib_model, members):
    rows = (
        model.transform(mllib_model.transform(members))
        .select("score", "probability")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [row.probability[1] for row in rows], abs=1e-7
    )


def test_scores_match_mllib_without_subsampling(
    spark, members, by_mllib, monkeypatch, tmp_path
):
    estimator = BoostedTrees(inputCols=FEATURE_NAMES, maxIter=8, rowShare=1)
    importances = dict(estimator.fit(members).top_features(spark))
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    estimator.fit(members).save(f"{tmp_path}/model")
    model = BoostedTreesModel.load(f"{tmp_path}/model")
    assert dict(model.top_features(spark)) == pytest.approx(importances, abs=1e-6)
    assert [len(tree) for tree in model.trees] == [
        tree.numNodes for tree in by_mllib.trees
    ]
    assert_same_scores(model, by_mllib, members)


def test_loads_legacy_model_saved_with_mllib_trees(members, by_mllib, tmp_path):
    legacy_model = BoostedTreesModel(FEATURE_NAMES)
    legacy_model.clear(legacy_model.treeList)
    legacy_model.save(f"{tmp_path}/model")
    by_mllib.save(f"{tmp_path}/model/trees")
    assert_same_scores(BoostedTreesModel.load(f"{tmp_path}/model"), by_mllib, members)


def test_threshold_comparisons_on_packed_bins_match_raw_values():
    rng = np.random.default_rng(1)
    columns = np.array(
        [
            rng.integers(size, size=5000) / 3
            for size in (1, 2, 2, 5, 32, 33, 10**6, 10**6)
        ]
    )
    bins = Bins([compute_bin_edges(column) for column in columns])
    codes = bins.encode(columns)
    assert len(codes) == 3
    for feature, column in enumerate(columns):
        for threshold in bins.thresholds[feature]:
            assert (
                bins.exceeds(codes, feature, threshold) == (column > threshold)
            ).all()


def test_frequent_value_gets_one_bin_and_remaining_bins_are_balanced():
    values = np.concatenate([np.zeros(9000), np.arange(1, 311)])
    assert np.bincount(compute_bin_edges(values).searchsorted(values)).tolist() == [
        9000
    ] + [10] * (N_BINS - 1)


def test_binned_rows_are_cached_deserialized_with_disk_fallback(members):
    with BinnedRows(
        members, 6000, FEATURE_NAMES, "label", "member_id", 1
    ) as binned_rows:
        for _ in range(TREES_PER_UPDATE):
            binned_rows.add(STUMP)
            storage_level = binned_rows._blocks.getStorageLevel()
            assert storage_level.deserialized and storage_level.useDisk


def test_pending_trees_are_applied_only_to_rows_in_the_node(monkeypatch):
    row_counts = []
    original_add_trees = tree_kernels.add_trees

    def record_row_count(margins, *args):
        row_counts.append(len(margins))
        return original_add_trees(margins, *args)

    monkeypatch.setattr(tree_kernels, "add_trees", record_row_count)
    bins = Bins([np.array([0.5])])
    keys = np.arange(1000, dtype=np.uint32)
    block = (
        bins.encode(np.array([keys < 10])),
        keys,
        np.ones(1000, np.int8),
        np.zeros(1000),
    )
    sample_fn = partial(tree_kernels.is_drawn, 1, 0, 1)
    residual_fn = partial(tree_kernels.loss_residuals, bins, [STUMP])
    [totals] = tree_kernels.node_histograms(
        bins, [((0, 0.5, True),)], sample_fn, residual_fn, [block]
    )
    assert row_counts == [10]
    assert totals[0, 0].tolist() == [
        [0, 0],
        [10, 10 * round(2 * (1 - np.tanh(0.2)) / RESIDUAL_UNIT)],
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_histogram_totals_are_exact_for_large_batch_of_max_residuals(label):
    n_rows = 10**6
    sign = 2 * label - 1
    bins = Bins([np.array([0.5])])
    values = (np.arange(n_rows) % 7 > 0).astype(float)
    arrays = pa.ListArray.from_arrays(np.arange(n_rows + 1), values)
    batch = pa.record_batch(
        {
            "values": arrays,
            "key": np.arange(n_rows) << 32,
            "label": np.full(n_rows, label),
        }
    )
    blocks = [
        pickle.loads(serialized["block"][0].as_py())
        for serialized in tree_kernels.binned_blocks(bins, [batch])
    ]
    residual_fn = partial(tree_kernels.loss_residuals, bins, [[Node(-50.0 * sign)]])
    [totals] = tree_kernels.node_histograms(
        bins, [(), ((0, 0.5, True),)], lambda keys: keys % 5 > 0, residual_fn, blocks
    )
    bin_counts = np.bincount(values[np.arange(n_rows) % 5 > 0].astype(int))
    lower_bin, upper_bin = (
        [count, count * 4 * sign / RESIDUAL_UNIT] for count in bin_counts
    )
    assert totals[:, 0].tolist() == [[lower_bin, upper_bin], [[0, 0], upper_bin]]
