"""Approximate results must be within their stated error bounds of the exact values."""

import numpy as np
import pytest

from claimwright.operators.evaluation import compute_ranking_metrics
from claimwright.operators.ordering import rank_members
from claimwright.operators.sketches import estimate_score_metrics
from claimwright.plans import estimates
from claimwright.plans.costs_sql import CATEGORY_SQL, MEMBER_YEARS_SQL
from claimwright.plans.evaluation_sql import RANKED_SQL
from tests.support import reference_feature_table, pairwise_auc, run_sql


def assert_rank_error(estimate, values, quantile, relative_error):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approx_cost_thresholds_within_rank_error(spark, any_dir):
    _, groups = run_sql(
        any_dir,
        f"""SELECT plan_year, if(grouping(plan_type) = 1, 'all', 'plan'), plan_type, list(total::DOUBLE)
            FROM ({MEMBER_YEARS_SQL}) GROUP BY plan_year, ROLLUP (plan_type)""",
    )
    totals = {group[:3]: group[3] for group in groups}
    for row in estimates.approx_cost_thresholds(spark, any_dir).collect():
        assert row.n_members == len(totals[row[:3]])
        assert_rank_error(row.threshold, totals.pop(row[:3]), 0.9, 0.001)
    assert not totals


def test_approx_knots_within_rank_error(spark, any_dir):
    members = reference_feature_table(any_dir).dropna()
    knots = (
        estimates.approx_knot_grid(spark, any_dir).toPandas().sort_values("level_no")
    )
    assert len(knots) == 210 and set(knots.n_members) == {len(members)}
    assert knots.groupby("feature").knot.is_monotonic_increasing.all()
    for row in knots.itertuples():
        assert_rank_error(
            row.knot, members[row.feature], 0.1 + 0.8 * (row.level_no - 1) / 6, 0.002
        )


def test_approx_score_metrics_within_tolerance(spark, any_dir):
    _, groups = run_sql(
        any_dir,
        f"SELECT model, list([label, score]) FROM ({RANKED_SQL}) GROUP BY model",
    )
    rows_by_model = dict(groups)
    for row in estimates.approx_score_metrics(spark, any_dir).collect():
        labels, scores = np.array(rows_by_model.pop(row.model)).T
        assert (row.n_members, row.positives) == (len(labels), labels.sum())
        assert row.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=0.002)
        assert_rank_error(row.cutoff_5pct, scores, 0.95, 0.001)
    assert not rows_by_model


def test_approx_auc_handles_many_tied_and_nearly_tied_scores(spark):
    scored = spark.range(100_000).selectExpr(
        "'m' AS model",
        "id AS member_id",
        "int(id % 10 = 1) AS label",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id = 2 THEN -1e300 ELSE 1 + (label + randn(1)) * 1e-10 END AS score",
    )
    exact_auc = compute_ranking_metrics(rank_members(scored, ["model"])).first().roc_auc
    assert estimate_score_metrics(scored).first().roc_auc == pytest.approx(
        exact_auc, abs=0.002
    )


def test_approx_distinct_claimants_within_tolerance(spark, any_dir):
    _, groups = run_sql(
        any_dir,
        f"""SELECT plan_year, service_category, (service_day + 6) // 7 AS week_no, count(*), count(DISTINCT member_id)
            FROM claims
            WHERE member_id IS NOT NULL AND plan_year IN (1, 2) AND service_day BETWEEN 1 AND 365
              AND {CATEGORY_SQL} <> 'other'
            GROUP BY plan_year, ROLLUP (service_category, week_no)""",
    )
    exact_counts = {group[:3]: group[3:] for group in groups}
    for row in estimates.approx_distinct_claimants(spark, any_dir).collect():
        n_lines, n_claimants = exact_counts.pop(row[:3])
        assert row.n_lines == n_lines
        assert row.claimants >= 1 and row.claimants == pytest.approx(
            n_claimants, rel=0.05, abs=3
        )
    assert not exact_counts
