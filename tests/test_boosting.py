import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from claimwright.models import boosting, tree_search
from claimwright.models.boosting import BoostedTrees, BoostedTreesModel
from claimwright.operators.features import FEATURES
from claimwright.plans import training
from claimwright.session import run_concurrently
from tests.support import assert_beats_prior_spend, join_features


@pytest.fixture(scope="module")
def full_size(spark, medium_dir, awkward_dir):
    """Run the scoring and feature importance jobs with all 300 trees, concurrently to save time."""
    scores, importances = run_concurrently(
        spark,
        lambda: training.gradient_boosting(spark, medium_dir),
        lambda: training.feature_importance(spark, awkward_dir),
    )
    return {"scores": scores, "importances": importances}


def test_scores_are_calibrated_and_beat_prior_spend_baseline(full_size, medium_dir):
    scores = join_features(full_size["scores"], medium_dir)
    train_df = scores[scores.split == "train"]
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score > 0.5)).all()
    assert train_df.score.mean() == pytest.approx(train_df.label.mean(), abs=0.01)
    assert_beats_prior_spend(scores)


def test_top_15_features_are_ranked_by_importance(full_size):
    rows = sorted(full_size["importances"].collect())
    importances = [row.importance for row in rows]
    assert [row["rank"] for row in rows] == list(range(1, 16))
    assert len({row.feature for row in rows} & set(FEATURES)) == 15
    assert (
        importances == sorted(importances, reverse=True)
        and 0.5 <= sum(importances) <= 1
    )


@pytest.fixture(scope="module")
def toy(spark):
    return spark.range(1000).selectExpr(
        "id AS member_id",
        "1 AS flat",
        "rand(1) AS noise",
        "rand(100) AS signal",
        "int(signal > 0.8) AS label",
    )


@pytest.fixture(scope="module")
def few_trees():
    return BoostedTrees(inputCols=["flat", "noise", "signal"], maxIter=5)


def test_predictive_feature_has_highest_importance(spark, toy, few_trees):
    importances = dict(few_trees.fit(toy).top_features(spark))
    assert (
        importances["signal"] > 0.9
        and importances["flat"] == 0
        and sum(importances.values()) == pytest.approx(1)
    )


def test_importance_is_fraction_of_explained_variance(spark):
    """Risk is 0.3 + 0.3 a + 0.1 b for two balanced binary features, so `a` accounts for 90% of explained variance."""
    train_df = spark.range(4000).selectExpr(
        "id AS member_id",
        "id % 2 AS a",
        "id DIV 2 % 2 AS b",
        "int(id DIV 4 % 10 < 3 + 3 * a + b) AS label",
    )
    model = BoostedTrees(inputCols=["a", "b"], maxIter=25, maxDepth=1, rowShare=1).fit(
        train_df
    )
    assert dict(model.top_features(spark)) == pytest.approx(
        {"a": 0.9, "b": 0.1}, abs=0.03
    )


def test_scores_are_unchanged_by_row_order_and_save_load(toy, few_trees, tmp_path):
    few_trees.fit(toy.orderBy("noise").repartition(3)).save(str(tmp_path / "model"))
    loaded_model = BoostedTreesModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(toy).collect()
        == few_trees.fit(toy).transform(toy).collect()
    )


def test_members_with_missing_features_get_null_scores(toy, few_trees):
    df_with_nulls = toy.withColumn(
        "noise", F.when(F.col("member_id") > 9, F.col("noise"))
    )
    unscored_df = (
        few_trees.fit(df_with_nulls)
        .transform(df_with_nulls)
        .filter("score IS NULL AND predicted IS NULL")
    )
    assert sorted(row.member_id for row in unscored_df.collect()) == list(range(10))


def test_fit_is_independent_of_cluster_size(
    spark, few_trees, monkeypatch, session_settings
):
    members = spark.range(45_000).selectExpr(
        "id AS member_id",
        "1 AS flat",
        "hash(id) AS noise",
        "id % 97 AS signal",
        "int(id % 89 < signal) AS label",
    )

    def fit_and_score(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        session_settings({"spark.sql.shuffle.partitions": str(n_cores)})
        model = few_trees.fit(members.repartition(n_cores))
        return model.transform(members).toArrow()["score"], dict(
            model.top_features(spark)
        )

    (scores, importances), (other_scores, other_importances) = fit_and_score(
        2
    ), fit_and_score(16)
    assert scores == other_scores and importances == pytest.approx(
        other_importances, rel=1e-12
    )


def test_distributed_fit_uses_all_cores_and_matches_single_task_fit(
    spark, toy, few_trees, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    single_task_trees = few_trees.fit(toy).trees
    monkeypatch.setattr(tree_search, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(tree_search, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(tree_search, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(tree_search, "FAN_IN", 4)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    assert (
        tree_search.BinnedRows(
            toy, 1000, ["signal"], "label", "member_id", 1
        )._blocks.getNumPartitions()
        == 12
    )
    assert few_trees.fit(toy).trees == single_task_trees


def test_each_tree_independently_subsamples_80_percent_of_rows(
    toy, few_trees, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    keys = np.random.default_rng(1).integers(2**32, size=10**5, dtype=np.uint32)
    sample_masks = []
    original_histograms = tree_search.BinnedRows.histograms

    def spy_histograms(binned_rows, paths, sampler):
        totals = original_histograms(binned_rows, paths, sampler)
        if paths == [()]:
            assert totals[0, 0, :, 0].sum() == pytest.approx(800, abs=50)
            sample_masks.append(sampler(keys).astype(float))
        return totals

    monkeypatch.setattr(tree_search.BinnedRows, "histograms", spy_histograms)
    few_trees.fit(toy)
    assert np.inner(sample_masks, sample_masks) / len(keys) == pytest.approx(
        0.64 + 0.16 * np.eye(5), abs=0.01
    )
