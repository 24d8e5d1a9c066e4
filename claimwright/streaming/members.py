"""Per-member metrics whose running aggregates are kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.models.scorecards import apply_scorecards
from claimwright.operators.features import with_roster_features, usage_features
from claimwright.operators.utilization import filter_claims, aggregate_yearly_usage
from claimwright.sources.versioned import keep_latest_by_key
from claimwright.sources.workspace import materialize
from claimwright.streaming.base import StreamingView
from claimwright.streaming.lookups import RosterLookup, get_affected_members
from claimwright.vocabulary import HISTORY_YEAR


class LiveUtilization(StreamingView):
    """Maintains one row of spend and acute event counts per claimant and plan year."""

    _KEY = ("member_id", "plan_year")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.usage = self.table(
            "usage",
            "member_id string, plan_year int, total_paid double, claim_count bigint, avg_claim double, "
            "max_claim double, er_visits bigint, ip_admits bigint",
            keep_latest_by_key(*self._KEY),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return aggregate_yearly_usage(
            lines, *(name for name in self.usage.schema.names if name not in self._KEY)
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.usage.apply(batch_id, batch_df)

    def current(self) -> DataFrame:
        return self.usage.read()


class LiveRiskScores(StreamingView):
    """Maintains the latest score per stored model and member. Each micro-batch rescores only the affected members."""

    def __init__(
        self, members: DataFrame, sdoh: DataFrame, terms: DataFrame, folder: str
    ):
        super().__init__(members.sparkSession, folder)
        self.roster = RosterLookup(with_roster_features(members, sdoh), folder)
        self.terms = terms
        self.scores = self.table(
            "scores",
            "model string, member_id string, y1_claim_count bigint, score double",
            keep_latest_by_key("model", "member_id"),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return usage_features(filter_claims(lines, HISTORY_YEAR), HISTORY_YEAR)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        usage = materialize(batch_df)
        features = self.roster.covering(get_affected_members(usage)).join(
            usage, "member_id"
        )
        self.scores.apply(
            batch_id,
            apply_scorecards(
                features, self.terms, keep=["member_id", "y1_claim_count"]
            ),
        )

    def current(self) -> DataFrame:
        return self.scores.read()
