from claimwright.operators import grouping
from claimwright.operators.utilization import aggregate_yearly_usage
from tests.support import max_partition_rows


def test_yearly_usage_bounds_claimants_per_partition(scattered_claims):
    usage = aggregate_yearly_usage(scattered_claims)
    assert sorted(usage.groupBy("claim_count", "total_paid").count().collect()) == [
        (2, 2, 20_000),
        (5000, 5000, 2),
    ]
    assert max_partition_rows(usage) < 1000
