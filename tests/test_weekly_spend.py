"""Test that weekly spend tasks do not buffer a batch's claim lines. All member and claim data is synthetic."""

import pytest

from claimwright.operators import joins
from claimwright.plans import streams, streams_sql
from claimwright.streaming import lookups
from claimwright.streaming.reports import WeeklySpend
from tests.sample_data import frame, line, member, write_tables
from tests.support import (
    assert_matches_sql,
    max_partition_rows,
    get_physical_plan,
    count_scanned_rows,
)


@pytest.fixture
def roster(spark):
    return spark.range(10_001).selectExpr(
        "if(id < 10000, string(id), 'pooled') AS member_id", "'HMO' AS plan_type"
    )


def make_skewed_claim_lines(spark, n_lines):
    """Generate claim lines where half share one hot key, the pooled account's member ID."""
    return spark.range(n_lines, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'pooled', string(id % 10000)) AS member_id",
        "2 AS plan_year",
        "'pharmacy' AS service_category",
        "cast(id AS decimal(18, 2)) AS paid_amount",
        "1 AS service_day",
    )


def test_join_avoids_sort_and_splits_skewed_partition(
    spark, roster, tmp_path, as_if_large, session_settings, monkeypatch
):
    session_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    weekly_spend = WeeklySpend(roster, str(tmp_path))
    captured = []
    monkeypatch.setattr(
        weekly_spend.weeks,
        "apply",
        lambda _, df: captured.extend([df.collect(), get_physical_plan(df)]),
    )
    weekly_spend.take_batch(
        weekly_spend.prepare(make_skewed_claim_lines(spark, 50_000)), 0
    )

    rows, plan = captured
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert rows == [("HMO", 2, 1, "pharmacy", 50_000, 100 * sum(range(50_000)))]
    assert "ShuffledHashJoin(skew=true)" in final_plan and "Sort" not in final_plan


def test_hash_join_partition_count_scales_with_lookup_size(
    spark, roster, session_settings, monkeypatch
):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_PARTITION", 200)
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    with joins.hash_join(roster.select("member_id"), roster, ["member_id"]) as joined:
        assert max_partition_rows(joined) < 500
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_large_batch_is_scanned_once(spark, roster, tmp_path):
    make_skewed_claim_lines(spark, 200_000).write.parquet(f"{tmp_path}/claims")
    weekly_spend = WeeklySpend(roster, f"{tmp_path}/out")
    batch = weekly_spend.prepare(spark.read.parquet(f"{tmp_path}/claims"))
    assert (
        count_scanned_rows(spark, lambda: weekly_spend.take_batch(batch, 0)) < 250_000
    )
    assert weekly_spend.current().collect() == [
        ("HMO", 2, 1, "pharmacy", 200_000, sum(range(200_000)))
    ]


@pytest.mark.parametrize("first_id", ["A", None])
def test_finds_affected_members_beyond_initial_sample(spark, monkeypatch, first_id):
    monkeypatch.setattr(lookups, "FIRST_LINES", 3)
    batch = frame(
        spark, "claims", [line(first_id)] * 3 + [line("A"), line("B")]
    ).coalesce(1)
    claim_lines, affected_members = lookups.get_lines_and_affected_members(batch)
    assert (claim_lines.count(), sorted(affected_members)) == (5, ["A", "B"])


@pytest.mark.parametrize(("first_lines", "max_listed"), [(100, 100), (2, 100), (2, 0)])
def test_edge_case_rows_match_sql_in_small_and_large_batches(
    spark, tmp_path, as_if_large, monkeypatch, first_lines, max_listed
):
    monkeypatch.setattr(lookups, "FIRST_LINES", first_lines)
    monkeypatch.setattr(lookups, "MAX_LISTED_MEMBERS", max_listed)
    members = [
        member("A"),
        member("A"),
        member("A", plan_type="PPO"),
        member("", plan_type=None),
        member(None),
    ]
    claims = [
        line("A"),
        line("A"),
        line("A", paid="-0.01"),
        line("", category=None, paid=None),
        line("a"),
        line(None),
    ]
    claims += [
        line("A", day=366),
        (None,) * 5,
        *[line("", day=365, paid="9999999999999999.99")] * 12,
    ]
    data_dir = write_tables(tmp_path, members=members, claims=claims)
    assert_matches_sql(
        streams.stream_weekly_spend(spark, data_dir),
        data_dir,
        streams_sql.STREAM_WEEKLY_SPEND_SQL,
    )
