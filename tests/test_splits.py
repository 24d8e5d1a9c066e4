import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwright.operators.splits import with_folds, with_split
from claimwright.plans.costs_sql import HIGH_COST_LABEL_SQL
from claimwright.plans.features import stratified_split
from tests.support import run_sql


def make_labeled_members(spark, n_members, n_positive):
    ids = spark.range(n_members)
    return ids.selectExpr(
        "format_string('M%06d', id) AS member_id", f"int(id < {n_positive}) AS label"
    )


@pytest.mark.parametrize(
    ("n_members", "n_positive"),
    [(0, 0), (1, 0), (1, 1), (2, 1), (7, 7), (10, 5), (101, 9), (5003, 517)],
)
def test_split_sizes_are_exact(spark, n_members, n_positive):
    sizes = Counter(
        (row.label, row.split)
        for row in with_split(
            make_labeled_members(spark, n_members, n_positive)
        ).collect()
    )
    n_test = math.ceil(n_members / 4)
    assert sizes.total() == n_members
    assert sizes[0, "test"] + sizes[1, "test"] == n_test
    assert abs(sizes[1, "test"] * n_members - n_positive * n_test) <= n_members / 2


@pytest.mark.parametrize(("share", "n_test"), [(0, 0), (0.07, 7), (0.001, 1), (1, 100)])
def test_split_fraction_is_treated_as_exact_decimal(spark, share, n_test):
    assert (
        with_split(make_labeled_members(spark, 100, 10), share)
        .filter("split = 'test'")
        .count()
        == n_test
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(
    spark, session_settings
):
    members = make_labeled_members(spark, 2000, 200)
    baseline = set(with_split(members).collect())
    assert set(with_split(members, seed=43).collect()) != baseline
    session_settings({"spark.sql.shuffle.partitions": "37"})
    assert (
        set(with_split(members.orderBy(F.desc("member_id")).repartition(5)).collect())
        == baseline
    )


def test_split_is_uniform_across_id_ranges(spark):
    test_df = with_split(make_labeled_members(spark, 20_000, 2000)).filter(
        "split = 'test'"
    )
    bucket_counts = test_df.groupBy(F.substring("member_id", 2, 3)).count().collect()
    assert len(bucket_counts) == 20 and all(
        190 < row["count"] < 310 for row in bucket_counts
    )


@pytest.mark.parametrize(("n_members", "n_positive"), [(3, 1), (23, 4), (4001, 403)])
def test_folds_are_balanced_within_each_label(spark, n_members, n_positive):
    sizes = Counter(
        (row.label, row.fold)
        for row in with_folds(
            make_labeled_members(spark, n_members, n_positive), 5
        ).collect()
    )
    for label, n_label in enumerate([n_members - n_positive, n_positive]):
        counts = [sizes[label, fold] for fold in range(1, 6)]
        assert sum(counts) == n_label and max(counts) - min(counts) <= 1


def test_stratified_split_job_includes_all_members(spark, awkward_dir):
    rows = stratified_split(spark, awkward_dir).collect()
    _, labels = run_sql(
        awkward_dir,
        f"SELECT member_id, target_high_cost_y2 FROM ({HIGH_COST_LABEL_SQL})",
    )
    assert sorted((row.member_id, row.label) for row in rows) == sorted(labels)
    assert sum(row.split == "test" for row in rows) == math.ceil(len(labels) / 4)
