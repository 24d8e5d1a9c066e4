from claimwright.operators.timelines import aggregate_daily_spend
from claimwright.streaming.worklists import HighCostAlerts
from tests.support import max_partition_rows


def test_large_batch_is_processed_in_bounded_partitions(scattered_claims, tmp_path):
    alerts = HighCostAlerts(
        scattered_claims.select("member_id").distinct(), scattered_claims, str(tmp_path)
    )
    daily_spend = aggregate_daily_spend(scattered_claims, 2)
    totals, _ = alerts.ledger.post(daily_spend, 0)
    assert max_partition_rows(daily_spend) < 1600 and max_partition_rows(totals) < 1600

    alerts.take_batch(scattered_claims, 0)
    alert_counts = (
        alerts.current().groupBy("alert_day", "paid_to_date", "threshold").count()
    )
    assert sorted(alert_counts.collect()) == [(4, 2, 2, 10_000), (5, 5000, 2, 1)]
