"""Co-locate rows that must be compared, in groups that fit in a single task regardless of data skew."""

import math
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimwright.llm.tasks import make_group_function
from claimwright.operators.joins import lookup_join
from claimwright.session import get_shuffle_partitions
from claimwright.sources.workspace import store

BUCKET_ROWS = 200_000


def split_oversized_cells(
    rows: DataFrame, split_fn: Callable[[DataFrame], DataFrame], max_rows: int
) -> DataFrame:
    """Repeatedly apply ``split_fn`` to the rows of every ``cell`` that exceeds ``max_rows``.

    ``split_fn`` assigns rows to finer cells and sets ``is_final`` on those that cannot be split further. The caller
    must ensure that final cells are inherently small. Counts use map-side aggregation, so no task loads a whole cell.
    """
    completed_dfs = []
    while True:
        oversized_df = store(
            rows.where(~F.col("is_final"))
            .groupBy("cell")
            .count()
            .where(F.col("count") > max_rows)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, rows)
        flagged_df = store(lookup_join(rows, oversized_df, ["cell"], "left"))
        completed_dfs.append(flagged_df.where(F.col("count").isNull()).drop("count"))
        rows = split_fn(flagged_df.where(F.col("count").isNotNull()).drop("count"))


def map_cells(
    rows: DataFrame, function: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply ``function`` to hash buckets of whole cells, since most cells are too small to justify a separate call."""
    n_buckets = max(
        4 * get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / BUCKET_ROWS),
    )
    bucketed_df = rows.withColumn(
        "bucket", F.pmod(F.xxhash64("cell"), F.lit(n_buckets))
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        make_group_function(function), from_arrow_schema(schema)
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``function`` to cogrouped tiles that cover every left/right row pair with the same key exactly once.

    Each row has an ``id`` and a ``load``: the fraction of one call's capacity that it uses on its side. If a key's
    total load exceeds 1, that side is salted by id into slices and the other side is replicated to each slice. Rows
    with no matching key on the other side are dropped first.
    """
    loads_df = left.select(key, F.col("load").alias("left")).unionByName(
        right.select(key, F.col("load").alias("right")), allowMissingColumns=True
    )
    slice_counts_df = store(
        loads_df.groupBy(key).agg(
            *(F.ceil(F.sum(side)).alias(f"n_{side}") for side in ("left", "right"))
        )
    )
    one_tile_per_key = slice_counts_df.where(
        "n_left * n_right IS DISTINCT FROM 1"
    ).isEmpty()

    def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        if one_tile_per_key:
            return rows.drop("load").groupBy(key)
        rows = lookup_join(rows, slice_counts_df.dropna(), [key]).withColumn(
            f"{side}_slice", F.pmod(F.hash("id"), f"n_{side}")
        )
        rows = rows.withColumn(
            f"{other_side}_slice",
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)),
        )
        return rows.drop("load", "n_left", "n_right").groupBy(
            key, "left_slice", "right_slice"
        )

    def process_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            function(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else schema.empty_table()
        )

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(process_tile, from_arrow_schema(schema))
