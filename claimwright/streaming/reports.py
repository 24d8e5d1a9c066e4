"""Per-plan reports, updated incrementally from each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.claims import (
    sum_cents_sql,
    cents_to_dollars,
    has_service_date,
    paid_cents,
    reporting_category,
    week_number,
)
from claimwright.operators.joins import hash_join
from claimwright.operators.measures import (
    roll_up_rates,
    compute_count_deltas,
    compute_measure_counts,
    with_rate,
)
from claimwright.operators.utilization import count_lines_by_category, filter_claims
from claimwright.sources.versioned import sum_by_key
from claimwright.streaming.base import StreamingView
from claimwright.streaming.ledger import MemberLedger
from claimwright.streaming.lookups import RosterLookup, get_lines_and_affected_members
from claimwright.vocabulary import OUTCOME_YEAR, SERVICE_CATEGORIES


class LiveMeasures(StreamingView):
    """Quality rates per plan. Each batch writes a new report version by applying the affected members' deltas."""

    _BY = ("plan_type",)

    def __init__(
        self, members: DataFrame, state_dir: str, plan_year: int = OUTCOME_YEAR
    ):
        super().__init__(members.sparkSession, state_dir)
        self.roster = RosterLookup(members, state_dir)
        self.plan_year = plan_year
        self.ledger = MemberLedger(
            self.spark, f"{state_dir}/ledger", SERVICE_CATEGORIES
        )
        self.report = self.table(
            "report",
            "plan_type string, measure string, eligible_population bigint, numerator bigint, rate_pct double",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return filter_claims(lines, self.plan_year).select(
            "member_id", "plan_year", "service_category"
        )

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts, affected_members = self.ledger.post(
            count_lines_by_category(batch, self.plan_year), batch_id
        )
        deltas = compute_count_deltas(
            self.roster.covering(affected_members).join(counts, "member_id"), self._BY
        )
        self.report.replace(
            batch_id,
            roll_up_rates(
                deltas.unionByName(self.current().drop("rate_pct")), self._BY
            ),
        )

    def current(self) -> DataFrame:
        if self.report.next_version():
            return self.report.read()
        # Members can be eligible through their roster flags before any claim line arrives.
        zero_counts = self.roster.members.withColumns(
            dict.fromkeys(SERVICE_CATEGORIES, F.lit(0))
        )
        return with_rate(compute_measure_counts(zero_counts, self._BY))


class WeeklySpend(StreamingView):
    """Claim line counts and spend by plan, service week and category. Late-arriving lines update their service week."""

    _CELL = ("plan_year", "week_no", "category")

    def __init__(self, members: DataFrame, state_dir: str):
        super().__init__(members.sparkSession, state_dir)
        self.roster = RosterLookup(members.select("member_id", "plan_type"), state_dir)
        self.weeks = self.table(
            "weeks",
            "plan_type string, plan_year int, week_no int, category string, n_lines bigint, cents double",
            sum_by_key("plan_type", *self._CELL),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.filter(has_service_date()).select(
            "member_id",
            "plan_year",
            week_number().alias("week_no"),
            reporting_category().alias("category"),
            paid_cents().alias("cents"),
        )

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A member rarely has two lines per week and category, so join first, then aggregate into a few per-plan groups.
        aggregations = F.count("*").alias("n_lines"), F.expr(sum_cents_sql()).alias(
            "cents"
        )
        lines, affected_members = get_lines_and_affected_members(batch)
        with hash_join(
            lines, self.roster.covering(affected_members), ["member_id"]
        ) as lines_with_plan:
            self.weeks.apply(
                batch_id,
                lines_with_plan.groupBy("plan_type", *self._CELL).agg(*aggregations),
            )

    def current(self) -> DataFrame:
        return (
            self.weeks.read()
            .withColumn("paid", cents_to_dollars("cents"))
            .drop("cents")
        )
