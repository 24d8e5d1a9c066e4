import json
import math

import numpy as np
import pytest

from claimwright.operators.splits import holdout_rows, with_split
from claimwright.plans import annual, splines, training
from claimwright.plans.features import build_modeling_table
from claimwright.plans.quality_sql import (
    QUALITY_MEASURES_BY_PLAN_SQL,
    QUALITY_MEASURES_SQL,
)
from claimwright.plans.scoring import saved_model_scores
from tests.support import (
    assert_same_rows,
    reference_feature_table,
    pairwise_auc,
    run_sql,
)


@pytest.fixture(scope="module")
def report_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("reports")


@pytest.fixture(scope="module")
def earlier_report(spark, awkward_dir, report_dir):
    """Run the training job on a different dataset, leaving a stale report for the annual job to overwrite."""
    return annual.model_comparison(spark, awkward_dir, str(report_dir)).collect()


@pytest.fixture(scope="module")
def figures(spark, medium_dir, report_dir, earlier_report):
    return annual.annual_report_run(spark, medium_dir, str(report_dir)).collect()


@pytest.fixture(scope="module")
def results(report_dir, figures):
    [part_path] = (report_dir / "model_results.json").glob("part-*")
    return json.loads(part_path.read_text())


def test_model_comparison_returns_single_nested_row(awkward_dir, earlier_report):
    [report] = earlier_report
    assert report.n_train + report.n_test == len(
        reference_feature_table(awkward_dir).dropna()
    )
    assert len(report.mars.selected_basis) == min(12, report.mars.n_basis_functions)
    assert len(report.top_features) == 10


def test_quality_measures_match_sql(medium_dir, figures):
    overall = [row[2:6] for row in figures if row.report == "quality_measures_overall"]
    by_plan = [row[1:6] for row in figures if row.report == "quality_measures_by_plan"]
    assert_same_rows(overall, run_sql(medium_dir, QUALITY_MEASURES_SQL)[1])
    assert_same_rows(by_plan, run_sql(medium_dir, QUALITY_MEASURES_BY_PLAN_SQL)[1])


def test_model_metrics_match_saved_results(medium_dir, figures, results):
    rows = [row for row in figures if row.report == "model_results"]
    assert len(rows) == 16
    assert all(
        row.model_value == results.get(row.segment, results)[row.item] for row in rows
    )
    labels = reference_feature_table(medium_dir).dropna().target_high_cost_y2
    assert (results["n_test"], results["base_rate"]) == (
        math.ceil(len(labels) / 4),
        round(labels.mean(), 4),
    )


@pytest.mark.parametrize("model", ["baseline_logreg", "gradient_boosting", "mars"])
def test_metrics_match_saved_curves(spark, report_dir, results, model):
    def read_curve(name):
        return (
            spark.read.parquet(str(report_dir / f"{name}.parquet"))
            .where(f"model = '{model}'")
            .toPandas()
        )

    roc = read_curve("roc_curve").sort_values("point_no")
    gain = read_curve("gain_curve").set_index("budget_pct")
    assert results[model]["roc_auc"] == round(np.trapezoid(roc.tpr, roc.fpr), 4) > 0.75
    assert len(gain) == 25
    if model != "baseline_logreg":
        assert results[model]["capture_at_20pct"] == round(
            gain.capture_pct[20] / 100, 3
        )


def test_metrics_match_single_model_jobs(spark, medium_dir, results):
    for model, job in {
        "baseline_logreg": training.logistic_baseline,
        "mars": splines.mars_classifier,
    }.items():
        test_df = job(spark, medium_dir).where("split = 'test'").toPandas()
        precisions = [
            test_df.label[test_df.score >= score].mean()
            for score in test_df.score[test_df.label == 1]
        ]
        assert results[model]["roc_auc"] == round(
            pairwise_auc(test_df.label, test_df.score), 4
        )
        assert results[model]["avg_precision"] == round(np.mean(precisions), 4)
    top_5pct = test_df.sort_values(
        ["score", "member_id"], ascending=[False, True]
    ).head(len(test_df) // 20)
    assert results["mars"]["lift_at_5pct"] == round(
        top_5pct.label.mean() / test_df.label.mean(), 2
    )


@pytest.mark.parametrize("model", ["baseline_logreg", "gradient_boosting", "mars"])
def test_saved_model_scores_roster_and_reproduces_reported_auc(
    spark, medium_dir, report_dir, results, model
):
    scores = saved_model_scores(
        spark, medium_dir, str(report_dir / "models" / model)
    ).toPandas()
    features = reference_feature_table(medium_dir)
    assert (len(scores), scores.score.count()) == (
        len(features),
        len(features.dropna()),
    )
    test_df = (
        holdout_rows(with_split(build_modeling_table(spark, medium_dir)))
        .toPandas()
        .merge(scores)
    )
    assert results[model]["roc_auc"] == round(
        pairwise_auc(test_df.label, test_df.score), 4
    )


def test_top_features_match_saved_feature_importances(spark, report_dir, results):
    rows = sorted(
        spark.read.parquet(str(report_dir / "feature_importance.parquet")).collect()
    )
    assert len(rows) == 15
    assert list(results["top_features"].items()) == [
        (row.feature, round(row.importance, 4)) for row in rows[:10]
    ]
