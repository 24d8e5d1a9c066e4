"""Streaming ingestion of late-arriving claim lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimwright.operators.ingest import is_accepted, with_intake_status
from claimwright.sources.schemas import LATE_CLAIMS
from claimwright.sources.workspace import materialize
from claimwright.streaming.base import StreamingView
from claimwright.streaming.lookups import (
    RosterLookup,
    compute_id_ranges,
    build_range_filter,
    get_affected_members,
)

_INTAKE_SCHEMA = StructType(
    [
        *LATE_CLAIMS.fields,
        StructField("status", StringType()),
        StructField("plan_type", StringType()),
    ]
)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``, keeping the earliest received record, and materialize the result."""
    # Partial aggregation removes duplicates before the shuffle, so a heavily duplicated id causes no skew.
    earliest_record = F.min(F.struct(*LATE_CLAIMS.names)).alias("line")
    return materialize(lines.groupBy("line_id").agg(earliest_record).select("line.*"))


def filter_new_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Anti-join materialized ``lines`` against a ``history`` table sorted by ``line_id``.

    Ids mostly increase over time, so new lines form a range beyond the history. A resent old line adds its own range,
    which costs one Parquet page read.
    """
    pruned_history = history.filter(
        build_range_filter("line_id", compute_id_ranges(lines, "line_id"))
    )
    return lines.join(pruned_history.select("line_id"), "line_id", "left_anti")


class ClaimIntake(StreamingView):
    """Writes each claim line exactly once: to ``accepted``, or to ``quarantine`` if it has no known member.

    Lines are deduplicated by ``line_id`` alone, keeping the earliest received record from the first batch that
    contains the id. Previously seen ids are looked up in the output tables, so the stream is stateless.
    """

    def __init__(self, members: DataFrame, folder: str):
        super().__init__(members.sparkSession, folder)
        self.roster = RosterLookup(members.select("member_id", "plan_type"), folder)
        self.accepted = self.table(
            "accepted", _INTAKE_SCHEMA, sorted_by="line_id", tiered=True
        )
        self.quarantine = self.table(
            "quarantine", _INTAKE_SCHEMA, sorted_by="line_id", tiered=True
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = deduplicate_lines(batch_df)
        history = self.accepted.unmerged(range(batch_id)).union(
            self.quarantine.unmerged(range(batch_id))
        )
        new_lines = filter_new_lines(lines, history) if batch_id else lines
        lines_with_status = materialize(
            with_intake_status(
                new_lines, self.roster.covering(get_affected_members(lines))
            )
        )
        self.accepted.apply(batch_id, lines_with_status.filter(is_accepted()))
        self.quarantine.apply(batch_id, lines_with_status.filter(~is_accepted()))

    def current(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())
