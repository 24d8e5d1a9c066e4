"""Versioned Parquet tables with exactly-once commits.

This is the idempotent sink used by the streams and the roster merge. Each commit is written to a new subfolder and
becomes visible only once Spark writes its ``_SUCCESS`` marker, so commits are atomic and a replay is detected by its
version. Nothing is overwritten or deleted; subfolders superseded by a ``whole`` or ``since`` commit are never read
again and can be expired.
"""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimwright.sources.filesystem import (
    finished_outputs,
    get_total_bytes,
    list_subfolders,
)
from claimwright.sources.tables import create_small_dataframe

VERSION = "_version"

# Commit kinds: a full snapshot, a single-version delta, or a compaction from the version after "since" to its own.
WHOLE = "whole"
CHANGES = "changes"
SINCE = "since"

# Commits are grouped into folders by version range, so finding the active ones lists only the latest ranges.
VERSIONS_PER_RANGE = 64

# A lookup in a sorted table reads whole Parquet pages, so keep them small.
SORTED_PAGE_ROWS = 1_000

MergeFunction = Callable[[DataFrame], DataFrame]


def sum_by_key(*key: str) -> MergeFunction:
    """Return a merge function that treats rows as increments and sums them by key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*key, VERSION)]
        return df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return merge


def keep_latest_by_key(*key: str) -> MergeFunction:
    """Return a merge function that treats rows as upserts and keeps the latest version of each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*key, VERSION)]
        return df.groupBy(*key).agg(
            *(F.max_by(name, VERSION).alias(name) for name in value_columns)
        )

    return merge


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str

    @property
    def first_version(self) -> int:
        if self.kind.startswith(SINCE):
            return int(self.kind.removeprefix(SINCE))
        return 0 if self.kind == WHOLE else self.version


class VersionedTable:
    """A folder of commits from a single writer, read as one table.

    Without ``merge``, commits are appended. With it, they are merged on read. Commits are compacted whenever
    ``compact_every`` have accumulated, so a reader never opens more than that many. With ``sorted_by``, a filter on
    that column skips all but a few Parquet pages.

    Use ``tiered`` compaction for a table that only grows. It skips a commit that is larger than all later ones
    combined, so a row is rewritten about once per doubling of the table, and about one large commit remains per doubling.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        compact_every: int = 16,
        sorted_by: str | None = None,
        tiered: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge
        self.compact_every = compact_every
        self.sorted_by = sorted_by
        self.tiered = tiered

    def next_version(self) -> int:
        return max((commit.version + 1 for commit in self._in_effect()), default=0)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merged_rows(self._in_effect())

    def unmerged(self, versions: range) -> DataFrame:
        """Return the unmerged rows of the active commits in a version range, including the ``VERSION`` column."""
        return self._stored_rows(
            [commit for commit in self._in_effect() if commit.version in versions]
        )

    def apply(self, version: int, changes: DataFrame) -> None:
        """Commit a delta, which must have one row per key if ``merge`` is set. Replaying the latest version is a no-op."""
        active_commits = self._in_effect()
        if (
            len(active_commits) >= self.compact_every
            and active_commits[-1].version < version
        ):
            self._compact(active_commits)
        self._deliver(version, CHANGES, changes)

    def replace(self, version: int, df: DataFrame) -> None:
        """Commit a full snapshot. Replaying the latest version is a no-op."""
        self._deliver(version, WHOLE, df)

    def _compact(self, commits: list[_Commit]) -> None:
        sizes = (
            [get_total_bytes(self.spark, commit.path) for commit in commits]
            if self.tiered
            else [0]
        )
        n_skipped = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(to_compact := commits[n_skipped:]) >= self.compact_every:
            kind = f"{SINCE}{to_compact[0].first_version:010d}" if n_skipped else WHOLE
            self._store(to_compact[-1].version, kind, self._merged_rows(to_compact))

    def _deliver(self, version: int, kind: str, df: DataFrame) -> None:
        latest = self.next_version() - 1
        if version > latest:
            self._store(version, kind, df)
        elif version == latest:
            # A stateful stream commits its state only once the replayed batch is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"{self.folder} is at version {latest} but got {version}; was a stream's checkpoint lost?"
            )

    def _store(self, version: int, kind: str, df: DataFrame) -> None:
        versioned_df = df.select(
            *self.schema.names, F.lit(version).cast("bigint").alias(VERSION)
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.sorted_by:
            partitioned_df = (
                versioned_df
                if kind == CHANGES
                else versioned_df.repartitionByRange(self.sorted_by)
            )
            versioned_df = partitioned_df.sortWithinPartitions(self.sorted_by)
            options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
        elif self.tiered and kind != CHANGES:
            versioned_df = versioned_df.hint("rebalance")
        range_folder = (
            f"{self.folder}/from-{version - version % VERSIONS_PER_RANGE:010d}"
        )
        versioned_df.write.options(**options).parquet(
            f"{range_folder}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        )

    def _in_effect(self) -> list[_Commit]:
        """Return the active commits in order: the fewest that cover every version. Superseded ranges are not listed."""
        commits, min_covered_version = [], math.inf
        ranges = [
            (int(folder.rpartition("-")[2]), folder)
            for folder in list_subfolders(self.spark, self.folder, "from-*")
        ]
        # Legacy tables store their commits directly in the root folder.
        for first_version, folder in reversed([(0, self.folder), *ranges]):
            for commit in (
                self._latest_first(folder)
                if first_version < min_covered_version
                else ()
            ):
                if commit.version < min_covered_version:
                    commits.insert(0, commit)
                    min_covered_version = commit.first_version
        return commits

    def _latest_first(self, folder: str) -> list[_Commit]:
        """List a folder's commits, newest first. Ties prefer the commit covering more versions, then the compacted one."""
        commits = []
        for name in finished_outputs(self.spark, folder):
            version, kind, _ = name.split("-")
            commits.append(_Commit(int(version), kind, f"{folder}/{name}"))
        return sorted(
            commits,
            key=lambda c: (-c.version, c.first_version, c.kind == CHANGES, c.path),
        )

    def _merged_rows(self, commits: list[_Commit]) -> DataFrame:
        df = self._stored_rows(commits)
        if self.merge and len(commits) > 1:
            df = self.merge(df)
        return df.select(*self.schema.names)

    def _stored_rows(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(VERSION, LongType())])
        if not commits:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )
