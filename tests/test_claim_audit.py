"""Test that the audit shuffles claim lines once, into partitions of bounded size. All test data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from claimwright.operators import audit, grouping
from claimwright.operators.audit import audit_claims
from claimwright.plans import inputs, inputs_sql
from claimwright.vocabulary import SERVICE_CATEGORIES
from tests.sample_data import EDGE_CASE_CATEGORIES, frame, line, member
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    max_partition_rows,
    get_physical_plan,
)


@pytest.fixture(params=[False, True], ids=["plain", "frequent"])
def any_sizes(request, monkeypatch):
    """Run once with the default thresholds and once with every repeated key treated as a hot key."""
    if request.param:
        monkeypatch.setattr(grouping, "HOT_KEY_SAMPLE", 1.0)
        monkeypatch.setattr(grouping, "COUNTED_ROWS_PER_TASK", 20)


def test_claims_are_shuffled_once_and_roster_is_not_broadcast(
    spark, small_dir, as_if_large
):
    plan = get_physical_plan(
        inputs.input_audit(spark, small_dir).filter("table_name = 'claims'")
    )
    assert len(re.findall(r"Arguments: hashpartitioning\(member_id", plan)) == 2
    assert "Broadcast" not in plan


@pytest.mark.parametrize("pooled_amount", ["id", "1"], ids=["distinct", "copies"])
def test_hot_key_does_not_skew_partitions(spark, monkeypatch, pooled_amount):
    monkeypatch.setattr(grouping, "COUNTED_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(grouping, "HOT_KEY_SAMPLE", 0.2)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'pooled', string(id % 5000)) AS member_id",
        f"if(id % 3 = 0, {pooled_amount}, id) AS amount",
    )
    roster = df.select("member_id", F.lit(True).alias("is_known")).distinct()
    shuffled_dfs = []
    original_repartition = type(df).repartition
    monkeypatch.setattr(
        type(df),
        "repartition",
        lambda *args: shuffled_dfs.append(original_repartition(*args))
        or shuffled_dfs[-1],
    )

    counts_df = grouping.counted_with_lookup(df, roster, "member_id")
    assert_same_rows(
        counts_df.collect(),
        df.groupBy(*df.columns).count().join(roster, "member_id", "left").collect(),
    )
    assert max_partition_rows(*shuffled_dfs) < 2000


def test_audit_matches_sql_on_edge_case_tables(spark, awkward_dir, any_sizes):
    assert_matches_sql(
        inputs.input_audit(spark, awkward_dir), awkward_dir, inputs_sql.INPUT_AUDIT_SQL
    )


def test_null_and_duplicate_member_ids(spark, any_sizes):
    """A null join key matches no member, and a claim line is counted once per matching roster row."""
    members = frame(
        spark, "members", [member("A"), member("B"), member("B"), member(None)]
    )
    claims = [
        line("A"),
        line("A", category=None),
        line("A", category=""),
        line("B"),
        line("B"),
        line("b"),
    ]
    claims += [line(None), *[(None,) * 5] * 3]
    report = audit_claims(frame(spark, "claims", claims), members).collect()
    assert {row.checked for row in report} == {12}
    assert {row.check_name: row.failed for row in report} == {
        "member_id": 5,
        "plan_year": 3,
        "service_category": 5,
        "paid_amount": 3,
        "service_day": 3,
        "repeats": 4,
    }


def test_known_categories_are_encoded_before_shuffle_without_collisions(
    spark, monkeypatch
):
    unknown_categories = [*EDGE_CASE_CATEGORIES, "0", "1"]
    claims = frame(
        spark,
        "claims",
        [
            line("A", category=name)
            for name in (*SERVICE_CATEGORIES, *unknown_categories)
        ]
        * 2,
    )
    shuffled_dfs = []
    original_fn = grouping.counted_with_lookup
    monkeypatch.setattr(
        audit,
        "counted_with_lookup",
        lambda df, *args: shuffled_dfs.append(df) or original_fn(df, *args),
    )

    failed = {
        row.check_name: row.failed
        for row in audit_claims(claims, frame(spark, "members", [])).collect()
    }
    assert (failed["service_category"], failed["repeats"]) == (
        2 * len(unknown_categories),
        len(SERVICE_CATEGORIES) + len(unknown_categories),
    )
    assert {row.service_category for row in shuffled_dfs[0].collect()} == set(
        unknown_categories
    )
