import pytest
from pyspark.sql import functions as F

from claimwright.operators.joins import lookup_join, salted_join
from tests.support import assert_same_rows, get_physical_plan

N_ROWS = 60_000


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a third of the rows are identical, and a quarter of the rest have a null join key."""
    return spark.range(N_ROWS, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 = 0 THEN NULL ELSE id % 1000 END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how):
    assert_same_rows(
        salted_join(rows, lookup, ["key"], how).collect(),
        rows.join(lookup, "key", how).collect(),
    )


def test_salting_distributes_duplicate_rows_and_null_keys(rows, lookup, as_if_large):
    joined = salted_join(rows, lookup, ["key"], "left")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < N_ROWS / 4


def test_lookup_is_broadcast_only_within_row_threshold(rows, lookup, as_if_large):
    assert "Broadcast" in get_physical_plan(
        lookup_join(rows, lookup, ["key"], max_broadcast_rows=900)
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(rows, lookup, ["key"], max_broadcast_rows=899)
    )


def test_salted_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, lookup, ["key"], "full")
