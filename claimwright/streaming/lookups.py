"""Predicate pushdown helpers for reading only a micro-batch's members or claim lines from tables sorted by id."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.sources.versioned import VersionedTable
from claimwright.sources.workspace import materialize

# A batch with more members than this falls back to a full scan and join, with the same result.
MAX_LISTED_MEMBERS = 1_000

# Number of lines to materialize when checking whether a batch has few enough members to collect.
FIRST_LINES = 4 * MAX_LISTED_MEMBERS

# Spark pushes a longer IN list down to Parquet as one predicate, which skips no pages between its min and max.
IDS_PER_LIST = 10

# Limits on the number of ranges covering a batch's ids, and on the approximate number of buckets they are built from.
MAX_ID_RANGES = 128
MAX_ID_STRETCHES = 20_000

AffectedMemberIds = list[str] | None


def get_affected_members(batch_df: DataFrame) -> AffectedMemberIds:
    """Return the distinct member ids in a materialized batch, or None if there are too many to collect."""
    rows = (
        batch_df.select("member_id")
        .dropna()
        .distinct()
        .limit(MAX_LISTED_MEMBERS + 1)
        .collect()
    )
    return [row.member_id for row in rows] if len(rows) <= MAX_LISTED_MEMBERS else None


def get_lines_and_affected_members(
    batch_df: DataFrame,
) -> tuple[DataFrame, AffectedMemberIds]:
    """Return all lines in a batch and its ``get_affected_members`` result. Only small batches are fully materialized.

    The first lines of a large batch usually show that it has too many members to collect, which saves a full scan.
    """
    first_lines = materialize(batch_df.limit(FIRST_LINES))
    member_ids = get_affected_members(first_lines)
    if first_lines.count() < FIRST_LINES:
        return first_lines, member_ids
    return batch_df, None if member_ids is None else get_affected_members(batch_df)


def build_member_filter(member_ids: AffectedMemberIds) -> Column:
    """Build a pushdown predicate that matches the given members, or all rows if ``member_ids`` is None."""
    if member_ids is None:
        return F.lit(True)
    if len(member_ids) <= IDS_PER_LIST:
        return F.col("member_id").isin(member_ids)
    return build_member_filter(member_ids[::2]) | build_member_filter(member_ids[1::2])


def compute_id_ranges(batch_df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a bounded list of ranges covering all ids in a materialized batch of any size, split at the widest gaps."""
    ids = batch_df.select(column).dropna()
    shifts = range(0, 64, 6)
    bucket_counts = ids.agg(
        *(F.approx_count_distinct(F.shiftright(column, shift), 0.2) for shift in shifts)
    ).first()
    bucket_shift = next(
        shift
        for shift, count in zip(shifts, bucket_counts)
        if count <= MAX_ID_STRETCHES
    )
    buckets = sorted(
        ids.groupBy(F.shiftright(column, bucket_shift))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    if not buckets:
        return []
    _, min_ids, max_ids = zip(*buckets)
    split_indices = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )[: MAX_ID_RANGES - 1]
    return [
        (min_ids[start], max_ids[end - 1])
        for start, end in pairwise([0, *sorted(split_indices), len(min_ids)])
    ]


def build_range_filter(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a pushdown predicate that lets the scan skip Parquet pages outside the given ranges."""
    return F.expr(
        " OR ".join(
            f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges
        )
        or "false"
    )


class RosterLookup:
    """A static lookup table with one row per member. The first small batch writes a sorted copy that later ones reuse."""

    def __init__(self, members: DataFrame, folder: str):
        self.members = members
        self.sorted = VersionedTable(
            members.sparkSession,
            f"{folder}/roster",
            members.schema,
            sorted_by="member_id",
        )

    def covering(self, member_ids: AffectedMemberIds) -> DataFrame:
        """Return the rows for the given members, or the full roster if ``member_ids`` is None."""
        if member_ids is None:
            return self.members
        if not self.sorted.next_version():
            self.sorted.replace(0, self.members)
        return self.sorted.read().filter(build_member_filter(member_ids))
