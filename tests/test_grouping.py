"""Large inputs must be shuffled into partitions of bounded size before aggregation, without changing results."""

from pyspark.sql import functions as F

from claimwright.operators import grouping
from claimwright.operators.features import aggregate_by_claimant
from claimwright.plans import features, features_sql
from tests.support import assert_matches_sql, max_partition_rows


def test_claimant_aggregation_bounds_partition_size(scattered_claims):
    aggregated_df = aggregate_by_claimant(scattered_claims)
    assert aggregated_df.agg(
        F.count("*"), F.sum("y1_claim_count"), F.sum("y2_cents")
    ).first() == (10_001, 25_000, 25e5)
    assert max_partition_rows(aggregated_df) < 500


def test_hot_key_is_distributed_across_partitions(scattered_claims, monkeypatch):
    shuffled_dfs, spread_by = [], grouping.spread_by
    monkeypatch.setattr(
        grouping,
        "spread_by",
        lambda *args: shuffled_dfs.append(spread_by(*args)) or shuffled_dfs[-1],
    )
    counts = grouping.aggregate_by(scattered_claims, ["member_id"], F.count("*"))
    assert dict(counts.collect()) == dict(
        scattered_claims.groupBy("member_id").count().collect()
    )
    assert max_partition_rows(*shuffled_dfs) < 2 * grouping.ROWS_PER_TASK


def test_repartitioned_features_match_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(grouping, "HOT_KEY_SAMPLE", 0.5)
    assert_matches_sql(
        features.member_features(spark, awkward_dir),
        awkward_dir,
        features_sql.MEMBER_FEATURES_SQL,
    )
