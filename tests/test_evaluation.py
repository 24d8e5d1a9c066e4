import numpy as np
import pytest

from claimwright.operators import evaluation
from claimwright.operators.ordering import rank_members
from claimwright.operators.uncertainty import paired_auc_standard_errors
from claimwright.plans.targeting import targeting_list
from claimwright.sources.tables import create_small_dataframe
from tests.support import pairwise_auc

SCORED_SCHEMA = "model string, member_id string, label int, score double"


@pytest.fixture(scope="module")
def scored(spark):
    labels = [1, 0, 1, 0, 1, 0, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.1]
    return create_small_dataframe(
        spark,
        [("m", str(i), *row) for i, row in enumerate(zip(labels, scores))],
        SCORED_SCHEMA,
    )


def test_roc_auc_counts_ties_as_half(scored):
    assert (
        evaluation.compute_ranking_metrics(rank_members(scored, ["model"]))
        .first()
        .roc_auc
        == 12.5 / 15
    )


def test_average_precision_is_not_interpolated(scored):
    actual = (
        evaluation.compute_average_precision(evaluation.score_steps(scored))
        .first()
        .avg_precision
    )
    assert actual == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)


def test_budget_targets_at_least_one_member_and_breaks_ties_by_id(scored):
    rows = sorted(
        evaluation.compute_lift_and_capture(
            rank_members(scored, ["model"]), [5, 25, 50]
        ).collect()
    )
    assert [(row.targeted, row.hits) for row in rows] == [(1, 1), (2, 1), (4, 2)]
    assert [row.lift for row in rows] == pytest.approx([8 / 3, 4 / 3, 4 / 3])
    assert [row.capture for row in rows] == pytest.approx([1 / 3, 1 / 3, 2 / 3])


def test_roc_curve_drops_intermediate_points_between_equal_steps(scored):
    rows = sorted(
        evaluation.compute_roc_curve(evaluation.score_steps(scored)).collect()
    )
    assert [(row.point_no, row.threshold, row.fpr, row.tpr) for row in rows] == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.8, 0.2, 2 / 3),
        (3, 0.6, 0.4, 2 / 3),
        (4, 0.5, 0.4, 1),
        (5, 0.1, 1, 1),
    ]


def test_standard_error_matches_stratified_bootstrap(spark):
    rng = np.random.default_rng(1)
    labels = np.repeat([1, 0], [80, 240])
    scores_a = labels + rng.normal(size=320)
    scores_b = np.rint(scores_a + rng.normal(size=320))
    rows = [
        (model, str(i), int(labels[i]), score)
        for model, scores in {"a": scores_a, "b": scores_b}.items()
        for i, score in enumerate(scores)
    ]
    actual = paired_auc_standard_errors(
        create_small_dataframe(spark, rows, SCORED_SCHEMA)
    ).first()

    resamples = (
        np.concatenate([rng.integers(0, 80, 80), rng.integers(80, 320, 240)])
        for _ in range(1500)
    )
    auc_diffs = [
        pairwise_auc(labels, scores_a[idx]) - pairwise_auc(labels, scores_b[idx])
        for idx in resamples
    ]
    assert (actual.auc_a, actual.auc_b) == pytest.approx(
        (pairwise_auc(labels, scores_a), pairwise_auc(labels, scores_b))
    )
    assert actual.std_error == pytest.approx(np.std(auc_diffs), rel=0.08)


def test_targeting_list_overwrites_previous_output(spark, small_dir, tmp_path):
    full_list = targeting_list(
        spark, small_dir, str(tmp_path), budget_share=1
    ).toPandas()
    targeting_list(spark, small_dir, str(tmp_path), budget_share=0.14)
    saved_list = spark.read.parquet(str(tmp_path / "targeting_list.parquet")).toPandas()
    assert (
        saved_list.model.value_counts().to_dict()
        == (full_list.model.value_counts() * 14 // 100).to_dict()
    )
