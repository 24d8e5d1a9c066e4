"""Streaming worklists whose entries can be added, updated or removed by late-arriving claim lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import cents_to_dollars
from claimwright.operators.outcomes import (
    HIGH_COST_QUANTILE,
    HISTORY_CENTS,
    with_yearly_cents,
)
from claimwright.operators.quantiles import exact_quantile
from claimwright.operators.timelines import (
    aggregate_daily_care,
    find_first_threshold_crossings,
    aggregate_daily_spend,
    stays_with_followup,
)
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.versioned import keep_latest_by_key
from claimwright.sources.workspace import materialize
from claimwright.streaming.base import StreamingView
from claimwright.streaming.ledger import MemberLedger
from claimwright.streaming.lookups import RosterLookup
from claimwright.vocabulary import HISTORY_YEAR, OUTCOME_YEAR


class HighCostAlerts(StreamingView):
    """Members whose outcome-year spend has reached the history year's high-cost threshold, with the day it did so.

    The threshold is computed from ``history`` when ``state_dir`` is first used and stays fixed across restarts.
    """

    def __init__(self, members: DataFrame, history: DataFrame, state_dir: str):
        super().__init__(members.sparkSession, state_dir)
        self.roster = RosterLookup(members.select("member_id"), state_dir)
        self.threshold_cents = self._fixed_threshold(history)
        self.ledger = MemberLedger(
            self.spark,
            f"{state_dir}/ledger",
            ["cents"],
            daily=True,
            total_type="double",
        )
        # A row with a null alert_day is a tombstone for the member's previous alert.
        self.alerts = self.table(
            "alerts",
            "member_id string, alert_day int, paid_to_date double",
            keep_latest_by_key("member_id"),
        )

    def _fixed_threshold(self, history: DataFrame) -> float | None:
        threshold_table = self.table("threshold", "cents double")
        if threshold_table.next_version():
            return threshold_table.read().first().cents
        totals = materialize(
            with_yearly_cents(self.roster.members, history, HISTORY_YEAR).select(
                HISTORY_CENTS
            )
        )
        threshold_cents = exact_quantile(totals, HISTORY_CENTS, HIGH_COST_QUANTILE)
        threshold_table.replace(
            0,
            create_small_dataframe(
                self.spark, [[threshold_cents]], threshold_table.schema
            ),
        )
        return threshold_cents

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.filter(F.col("plan_year") == OUTCOME_YEAR).drop("service_category")

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        daily_spend, affected_members = self.ledger.post(
            aggregate_daily_spend(batch, OUTCOME_YEAR), batch_id
        )
        daily_spend = daily_spend.join(
            self.roster.covering(affected_members), "member_id", "left_semi"
        )
        self.alerts.apply(
            batch_id, find_first_threshold_crossings(daily_spend, self.threshold_cents)
        )

    def current(self) -> DataFrame:
        alerts = self.alerts.read().filter(F.col("alert_day").isNotNull())
        return alerts.withColumn(
            "threshold", cents_to_dollars(F.lit(self.threshold_cents))
        )


class OpenFollowups(StreamingView):
    """Inpatient days with no follow-up office visit within 30 days, regardless of claim line arrival order."""

    def __init__(self, members: DataFrame, state_dir: str):
        super().__init__(members.sparkSession, state_dir)
        self.roster = RosterLookup(members.select("member_id", "plan_type"), state_dir)
        self.ledger = MemberLedger(
            self.spark,
            f"{state_dir}/ledger",
            ["inpatient_lines", "visit_lines"],
            daily=True,
        )
        # An upsert replaces the member's entire row, removing resolved stays. The array has at most one entry per day.
        self.worklist = self.table(
            "worklist",
            "member_id string, plan_type string, stays array<struct<stay_day: int, inpatient_lines: bigint>>",
            keep_latest_by_key("member_id"),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.drop("paid_amount")

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        daily_care, affected_members = self.ledger.post(
            aggregate_daily_care(batch), batch_id
        )
        stays = stays_with_followup(daily_care)
        open_stay = F.when(
            F.col("visits_30d") == 0, F.struct("stay_day", "inpatient_lines")
        )
        open_stays_by_member = stays.groupBy("member_id").agg(
            F.collect_list(open_stay).alias("stays")
        )
        self.worklist.apply(
            batch_id,
            open_stays_by_member.join(
                self.roster.covering(affected_members), "member_id"
            ),
        )

    def current(self) -> DataFrame:
        return self.worklist.read().select("member_id", F.inline("stays"), "plan_type")
