"""Exact ranks and running totals within groups that are too large for one task.

A window partitioned by model would sort a model's whole population on one core. Instead, rows are sorted
across the cluster and split into blocks of bounded size. Each block is aggregated to one row, those aggregates
provide each block's offset, and the remaining computation is local to the block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.joins import lookup_join
from claimwright.sources.workspace import materialize

# A block contains at most 2**BLOCK_BITS consecutive rows of one sorted partition.
BLOCK_BITS = 17

_GROUP = "_group"
_BLOCK = "_block"
_POSITION = "_position"
_BLOCK_KEY = [_GROUP, _BLOCK]


@dataclass(frozen=True)
class OrderedFrame:
    """Rows in a fixed order within groups. Chain ``with_`` methods to add columns; ``rows`` returns the result."""

    blocks: DataFrame

    @classmethod
    def sort(
        cls, frame: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedFrame:
        """Sort within the ``by`` groups, treating null as a valid key. ``order_by`` must break all ties."""
        sort_keys = [*by, *order_by]
        indexed_df = (
            frame.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn(_POSITION, F.monotonically_increasing_id())
        )
        # Every action resamples the range boundaries, so materialize the positions before using them.
        # Pack the grouping columns into a struct for null-safe joins: structs containing nulls compare equal.
        block_key_cols = {
            _GROUP: F.struct(*by) if by else F.lit(0),
            _BLOCK: F.shiftright(_POSITION, BLOCK_BITS),
        }
        return cls(materialize(indexed_df).withColumns(block_key_cols))

    def rows(self) -> DataFrame:
        return self.blocks.drop(_GROUP, _BLOCK, _POSITION)

    def with_rank(self) -> OrderedFrame:
        """Add the one-based ``rank`` and the group size as ``population``."""
        block_sizes = self.blocks.groupBy(*_BLOCK_KEY).agg(
            F.count("*").alias("size"), F.max(_POSITION).alias("last")
        )
        block_offsets = block_sizes.select(
            *_BLOCK_KEY,
            (F.sum("size").over(_across_blocks_window()) - F.col("last")).alias("rank"),
            F.sum("size").over(_whole_group_window()).alias("population"),
        )
        joined_df = lookup_join(self.blocks, materialize(block_offsets), _BLOCK_KEY)
        return OrderedFrame(
            joined_df.withColumn("rank", F.col("rank") + F.col(_POSITION))
        )

    def with_running_totals(self, *counts: str) -> OrderedFrame:
        """Add the running total ``<count>_so_far``, including the current row, and group total ``<count>_total``."""
        block_sums = self.blocks.groupBy(*_BLOCK_KEY).agg(
            *(F.sum(name).alias(name) for name in counts)
        )
        block_offsets = block_sums.select(
            *_BLOCK_KEY,
            *(
                (F.sum(name).over(_across_blocks_window()) - F.col(name)).alias(
                    f"{name}_so_far"
                )
                for name in counts
            ),
            *(
                F.sum(name).over(_whole_group_window()).alias(f"{name}_total")
                for name in counts
            ),
        )
        running_window = _within_block_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in counts
        }
        return OrderedFrame(
            self.blocks.join(block_offsets, _BLOCK_KEY).withColumns(totals)
        )

    def with_neighbours(self, value: Column) -> OrderedFrame:
        """Add ``is_first`` and ``next``, the lead of ``value`` (null in a group's last row). Requires non-null values."""
        first_values = self.blocks.groupBy(*_BLOCK_KEY).agg(
            F.min_by(value, _POSITION).alias("head")
        )
        block_boundaries = first_values.select(
            *_BLOCK_KEY,
            (F.row_number().over(_across_blocks_window()) == 1).alias("is_first"),
            F.lead("head").over(_across_blocks_window()).alias("next"),
        )
        neighbour_cols = {
            "is_first": F.col("is_first")
            & (F.row_number().over(_within_block_window()) == 1),
            "next": F.coalesce(
                F.lead(value).over(_within_block_window()), F.col("next")
            ),
        }
        return OrderedFrame(
            self.blocks.join(block_boundaries, _BLOCK_KEY).withColumns(neighbour_cols)
        )

    def with_column(self, name: str, value: Column) -> OrderedFrame:
        return OrderedFrame(self.blocks.withColumn(name, value))


def _within_block_window():
    return Window.partitionBy(*_BLOCK_KEY).orderBy(_POSITION)


def _across_blocks_window():
    return Window.partitionBy(_GROUP).orderBy(_BLOCK)


def _whole_group_window():
    return _across_blocks_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def rank_members(
    frame: DataFrame, by: Sequence[str], value: str = "score"
) -> DataFrame:
    """Add ``rank`` and ``population`` per group, ordering by ``value`` descending and breaking ties by member ID."""
    return OrderedFrame.sort(frame, by, [F.desc(value), "member_id"]).with_rank().rows()
