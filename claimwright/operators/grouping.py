"""High-cardinality aggregation with bounded task sizes.

Claim files are ordered by time, so a scan task sees most members only once. Map-side aggregation saves little and
holds a wide buffer for nearly every line. Instead, the narrow rows are shuffled first, with the partition count
scaled to the row count. Only hot keys, such as a pooled account, still use map-side aggregation.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.joins import HOT_KEY_SAMPLE, MAX_HOT_KEYS
from claimwright.session import get_shuffle_partitions
from claimwright.vocabulary import SEED

ROWS_PER_TASK = 1_000_000

# A key is hot if its row count reaches this fraction of the target rows per task.
HOT_KEY_SHARE = 0.1

# Counting duplicates holds each of a task's distinct rows in memory twice, plus its partition of the lookup table.
COUNTED_ROWS_PER_TASK = 200_000


def spread_by(rows: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition ``n_rows`` rows by non-skewed keys, targeting at most about ``ROWS_PER_TASK`` rows per task."""
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def aggregate_by(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` with bounded task sizes.

    Streaming DataFrames cannot be sized, so they fall back to a plain ``groupBy``.

    The aggregates may reference ``derived`` columns, which are added after the shuffle. Sampling is only used to size
    the shuffle and detect hot keys; every row is aggregated regardless. The input is scanned up to three times, so
    materialize it if it is expensive to compute.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.withColumns(dict(derived or {})).groupBy(*keys).agg(*aggregates)

    if rows.isStreaming:
        return aggregate(rows)
    key_hash = F.xxhash64(*keys)
    sample = rows.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE, SEED)
    sizes = sample.groupBy("key").agg((F.count("*") / HOT_KEY_SAMPLE).alias("size"))
    is_frequent = F.col("size") >= HOT_KEY_SHARE * ROWS_PER_TASK
    hot_keys, n_other_rows = sizes.agg(
        F.collect_list(F.when(is_frequent, F.col("key"))),
        F.sum(F.when(~is_frequent, F.col("size"))),
    ).first()
    if (n_other_rows or 0) <= ROWS_PER_TASK:
        return aggregate(rows)
    is_hot_key = key_hash.isin(hot_keys)
    return aggregate(spread_by(rows.filter(~is_hot_key), keys, n_other_rows)).union(
        aggregate(rows.filter(is_hot_key))
    )


def counted_with_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Compute ``rows.groupBy(*rows.columns).count().join(lookup, key, "left")`` with a single shuffle of ``rows``.

    Duplicate rows share a join key, so the count and the join use the same partitioning. Hot keys are salted by row
    hash, and heavily duplicated rows are pre-aggregated map-side. Sampling is only used to detect this skew and size
    the shuffle; every row is counted regardless. The input is scanned twice, or three times if any row is heavily
    duplicated.
    """
    key_hash = F.xxhash64(key)
    row_hash = F.xxhash64(*rows.columns)
    n_rows, hot_keys, hot_rows = _estimate_size_and_skew(
        rows.select(key_hash.alias("key"), row_hash.alias("row"))
    )
    n_partitions = math.ceil(max(n_rows, lookup.count()) / COUNTED_ROWS_PER_TASK)
    n_partitions = max(n_partitions, get_shuffle_partitions(rows.sparkSession))
    is_hot_key = key_hash.isin(hot_keys)
    is_hot_row = row_hash.isin(hot_rows)
    n_salts = 4 * n_partitions

    hot_row_counts = rows.filter(is_hot_row).groupBy(*rows.columns).count()
    partial_counts = (
        rows.filter(~is_hot_row).withColumn("count", F.lit(1)).union(hot_row_counts)
    )
    salt = F.when(is_hot_key, F.pmod(row_hash, F.lit(n_salts))).otherwise(0)
    salted_rows = partial_counts.withColumn("_salt", salt).repartition(
        n_partitions, key, "_salt"
    )
    row_counts = salted_rows.groupBy(*rows.columns, "_salt").agg(
        F.sum("count").alias("count")
    )

    max_salt = F.when(is_hot_key, n_salts - 1).otherwise(0).cast("bigint")
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return row_counts.join(
        salted_lookup.hint("shuffle_hash"), [key, "_salt"], "left"
    ).drop("_salt")


def _estimate_size_and_skew(hashes: DataFrame) -> tuple[float, list[int], list[int]]:
    """Sample the ``(key, row)`` hashes and return the estimated row count, hot key hashes and hot row hashes."""
    sizes = (
        hashes.sample(HOT_KEY_SAMPLE, SEED)
        .rollup("key", "row")
        .agg((F.count("*") / HOT_KEY_SAMPLE).alias("size"))
    )
    hot_groups = sizes.filter(F.col("size") >= HOT_KEY_SHARE * COUNTED_ROWS_PER_TASK)
    top_groups = (
        hot_groups.orderBy(F.desc("size"), "key", "row").limit(MAX_HOT_KEYS).collect()
    )
    return (
        max((group.size for group in top_groups), default=0),
        [
            group.key
            for group in top_groups
            if group.key is not None and group.row is None
        ],
        [group.row for group in top_groups if group.row is not None],
    )
