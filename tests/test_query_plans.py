"""Test the physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from claimwright.operators.features import aggregate_by_claimant
from claimwright.plans import JOBS
from claimwright.sources.tables import read_table
from tests.support import get_physical_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_features_for_both_years_use_one_scan_and_one_shuffle(spark, small_dir):
    plan = get_physical_plan(
        aggregate_by_claimant(read_table(spark, small_dir, "claims"))
    )
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)
    assert "partial_sum" in plan and "service_day" not in plan


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, small_dir):
    plan = get_physical_plan(JOBS["visit_matrix"](spark, small_dir))
    assert "EqualTo(plan_year,2)" in plan
    assert (
        "ReadSchema: struct<member_id:string,plan_year:int,service_category:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "measure_trend",
        "measure_rollup",
        "measure_restatement",
        "inpatient_followup_timing",
        "input_audit",
        "stored_model_scores",
        "targeted_cost_trajectory",
        "approx_cost_thresholds",
        "approx_distinct_claimants",
    ],
)
def test_claims_are_scanned_once_without_cross_joins_or_python_udfs(
    spark, small_dir, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("/claims.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    ("name", "plan_year"), [("knot_grid", 1), ("cold_start_model", 2)]
)
def test_single_year_job_pushes_down_year_filter(
    spark, small_dir, monkeypatch, name, plan_year
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    JOBS[name](spark, small_dir)
    [plan] = plans
    assert (
        plan.count("/claims.parquet") == 1 and f"EqualTo(plan_year,{plan_year})" in plan
    )


def test_selecting_label_prunes_feature_columns(spark, small_dir):
    labels = JOBS["member_features"](spark, small_dir).select("target_high_cost_y2")
    assert "ReadSchema: struct<y2_cents:double>" in get_physical_plan(labels)


def test_roc_auc_sorts_distinct_scores_and_not_members(spark, small_dir):
    assert "member_id" not in get_physical_plan(JOBS["roc_auc"](spark, small_dir))
