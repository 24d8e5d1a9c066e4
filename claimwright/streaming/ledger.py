"""Per-member running totals for views that need a member's full history.

A streaming aggregation emits only updated rows, and a stateful function would process every claim line of a pooled
account in one task. The ledger instead takes pre-aggregated batches and returns the complete totals of only the
affected members. It is sorted by member, so a small batch reads about one Parquet page per member.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators.grouping import spread_by
from claimwright.sources.versioned import VERSION, VersionedTable, sum_by_key
from claimwright.streaming.lookups import (
    AffectedMemberIds,
    build_member_filter,
    get_affected_members,
)

# The aggregations, joins and windows over a batch's totals each buffer their own copy of a task's entries.
COPIES_PER_ENTRY = 4


class MemberLedger:
    """Integer ``totals`` per member, or per member and ``day``, stored as one increment per batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        totals: Sequence[str],
        daily: bool = False,
        total_type: str = "bigint",
    ):
        key_types = (
            {"member_id": "string", "day": "int"} if daily else {"member_id": "string"}
        )
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (key_types | dict.fromkeys(totals, total_type)).items()
        )
        self.key, self.totals = list(key_types), totals
        self.table = VersionedTable(
            spark, folder, schema, sum_by_key(*key_types), sorted_by="member_id"
        )

    def post(
        self, increments: DataFrame, batch_id: int
    ) -> tuple[DataFrame, AffectedMemberIds]:
        """Commit a batch. Return its members' updated totals, with previous values as ``<total>_before``, and their ids."""
        self.table.apply(batch_id, increments)
        batch_entries = self.table.unmerged(range(batch_id, batch_id + 1))
        member_ids = get_affected_members(batch_entries)
        history = self.table.unmerged(range(batch_id)).filter(
            build_member_filter(member_ids)
        )
        history = history.join(
            batch_entries.select("member_id"), "member_id", "left_semi"
        )
        is_prior_batch = F.col(VERSION) < batch_id
        # A batch with too many members to collect may affect every entry. The row count comes from the Parquet footers.
        n_entries = (
            self.table.unmerged(range(batch_id + 1)).count()
            if member_ids is None
            else 0
        )
        # Each member has a bounded number of entries, and downstream windows and joins reuse this partitioning.
        partitioned_df = spread_by(
            batch_entries.unionByName(history),
            ["member_id"],
            COPIES_PER_ENTRY * n_entries,
        )
        totals = partitioned_df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.totals),
            *(
                F.sum(F.when(is_prior_batch, F.col(name)).otherwise(0)).alias(
                    f"{name}_before"
                )
                for name in self.totals
            ),
        )
        return totals, member_ids
