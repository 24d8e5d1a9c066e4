"""Outreach lists that are updated incrementally from batches of late claims and roster changes."""

from functools import partial

from pyspark.sql import DataFrame

from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models.scorecards import apply_scorecards
from claimwright.operators.features import with_roster_features
from claimwright.operators.joins import lookup_join
from claimwright.operators.roster import (
    effective_updates,
    enrolled_members,
    build_initial_state,
)
from claimwright.operators.tallies import (
    merge_tallies,
    build_features_from_partials,
    compute_usage_partials,
)
from claimwright.operators.targeting import BUDGET_SHARE, list_movements, rank_by_score
from claimwright.operators.utilization import filter_claims, join_to_roster
from claimwright.sources.schemas import CLAIMS, LATE_CLAIMS, MEMBER_UPDATES
from claimwright.sources.versioned import VersionedTable, keep_latest_by_key
from claimwright.sources.workspace import materialize
from claimwright.streaming.intake import deduplicate_lines, filter_new_lines
from claimwright.streaming.lookups import build_member_filter, get_affected_members
from claimwright.vocabulary import HISTORY_YEAR

_SCORES_SCHEMA = "model string, member_id string, score double"


class OutreachLists:
    """Persisted hinge model scores and the state needed to update them incrementally.

    Each batch writes only new claim lines and roster changes, and rescores only the affected members. Scores are
    written last and act as the commit marker, so the next call completes an interrupted batch. Batches may overlap,
    repeat and arrive out of order. The other arguments must not change for a given ``folder``.

    ``claims`` is read once and reduced to partial aggregates. These and the roster are sorted by member, so a small
    batch reads about one Parquet page per affected member, regardless of the size of that member's claim history.
    """

    def __init__(
        self,
        claims: DataFrame,
        sdoh: DataFrame,
        terms: DataFrame,
        folder: str,
        levels: Levels = DEFAULT_LEVELS,
    ):
        spark = claims.sparkSession
        self.claims = claims
        self.sdoh = sdoh
        self.terms = terms
        self.levels = levels
        self.first = VersionedTable(
            spark,
            f"{folder}/first_ranking",
            f"{_SCORES_SCHEMA}, rank long, population long",
        )
        create_sorted_table = partial(VersionedTable, spark, sorted_by="member_id")
        self.roster = create_sorted_table(
            f"{folder}/roster", MEMBER_UPDATES, keep_latest_by_key("member_id")
        )
        self.tallies = create_sorted_table(
            f"{folder}/tallies",
            compute_usage_partials(claims, levels).schema,
            merge_tallies,
            tiered=True,
        )
        self.lines = VersionedTable(
            spark, f"{folder}/late_lines", LATE_CLAIMS, sorted_by="line_id", tiered=True
        )
        self.scores = VersionedTable(
            spark,
            f"{folder}/scores",
            _SCORES_SCHEMA,
            keep_latest_by_key("model", "member_id"),
        )

    def start(self, members: DataFrame) -> None:
        """Write the partial aggregates and the initial roster, scores and ranks, unless they already exist."""
        next_version = self.scores.next_version()
        if not self.tallies.next_version():
            processed_lines = self.lines.unmerged(range(next_version)).select(
                *CLAIMS.names
            )
            history = filter_claims(self.claims, HISTORY_YEAR).unionByName(
                processed_lines
            )
            self.tallies.replace(0, compute_usage_partials(history, self.levels))
        if not next_version:
            self.roster.replace(0, build_initial_state(members))
            self.first.replace(
                0, rank_by_score(self._scores(members, self.tallies.read()))
            )
            self.scores.replace(0, self.first.read())

    def deliver(self, late_claims: DataFrame, member_updates: DataFrame) -> None:
        """Apply one batch of late claims and member updates. A batch with no new data commits nothing."""
        self._rescore()
        version = self.scores.next_version()
        new_lines = materialize(
            filter_new_lines(
                deduplicate_lines(filter_claims(late_claims, HISTORY_YEAR)),
                self.lines.read(),
            )
        )
        current_roster = self.roster.read().filter(
            build_member_filter(get_affected_members(member_updates))
        )
        changes = materialize(effective_updates(current_roster, member_updates))
        for table, df in ((self.lines, new_lines), (self.roster, changes)):
            if not df.isEmpty():
                table.apply(version, df)
        self._rescore()

    def movements(self, share: float = BUDGET_SHARE) -> DataFrame:
        """Compare the initial outreach lists with the current ones using ``list_movements``."""
        enrolled_ids = materialize(
            enrolled_members(self.roster.read()).select("member_id")
        )
        current_ranking = rank_by_score(
            self.scores.read().join(enrolled_ids, "member_id", "left_semi")
        )
        return list_movements(self.first.read(), current_ranking, enrolled_ids, share)

    def _rescore(self) -> None:
        """If a batch is written but not yet scored, aggregate its lines and rescore the affected enrolled members."""
        version = self.scores.next_version()
        if max(self.lines.next_version(), self.roster.next_version()) <= version:
            return
        lines, changes = (
            table.unmerged(range(version, version + 1))
            for table in (self.lines, self.roster)
        )
        affected_members = materialize(
            lines.select("member_id").union(changes.select("member_id")).distinct()
        )
        self.tallies.apply(version, compute_usage_partials(lines, self.levels))
        member_filter = build_member_filter(get_affected_members(affected_members))
        members, partials = (
            lookup_join(
                df.filter(member_filter), affected_members, ["member_id"], "left_semi"
            )
            for df in (enrolled_members(self.roster.read()), self.tallies.read())
        )
        self.scores.apply(version, self._scores(members, partials))

    def _scores(self, members: DataFrame, partials: DataFrame) -> DataFrame:
        features = with_roster_features(
            join_to_roster(
                members, build_features_from_partials(partials, self.levels)
            ),
            self.sdoh,
            self.levels,
        )
        feature_names = self.levels.features
        return apply_scorecards(
            features.select("member_id", *feature_names),
            self.terms,
            names=feature_names,
        )
