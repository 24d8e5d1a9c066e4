"""Skew-tolerant joins between a large DataFrame and a lookup table.

A pooled account can hold a third of all claim lines, and one area a third of all members. Jobs that can
aggregate before joining do not need these helpers; they are for jobs that need row-level output.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.session import get_shuffle_partitions, temporary_settings
from claimwright.vocabulary import SEED

MAX_BROADCAST_ROWS = 250_000
MAX_HOT_KEYS = 1_000

# Sampling only selects which keys to salt. Every row is joined regardless.
HOT_KEY_SAMPLE = 0.01

# Approximate maximum lookup rows per hash join partition, and the target size for coalescing small partitions.
LOOKUP_ROWS_PER_PARTITION = 250_000
JOIN_TASK_BYTES = "16m"

_ROW_KEEPING_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table's row count is within the limit, otherwise use ``salted_join``.

    Both sides may be scanned twice, so materialize any input that is expensive to compute.
    """
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if lookup.count() <= limit:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across all partitions.

    Only the lookup rows for hot keys are replicated. The salt depends on a row's values and input partition, so
    duplicate rows are distributed too and partitioning is deterministic across task retries.
    """
    if how not in _ROW_KEEPING_JOINS:
        raise ValueError(
            f"a salted join must be one of {_ROW_KEEPING_JOINS}, not {how!r}"
        )
    n_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*on)
    sample = rows.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE, SEED)
    is_hot_key = key_hash.isin(
        sample.freqItems(["key"], 1 / min(n_salts, MAX_HOT_KEYS)).first()[0]
    )

    row_salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(n_salts))
    max_salt = F.when(is_hot_key, n_salts - 1).otherwise(0)
    salted_rows = rows.withColumn("_salt", F.when(is_hot_key, row_salt).otherwise(0))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


@contextmanager
def hash_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield an inner join that scans ``rows`` once without sorting. Run actions on it inside the ``with`` block.

    Each task holds only its partition of the smaller side, and the partition count scales with the lookup table.
    Adaptive query execution picks the build side from runtime statistics and splits skewed partitions. It falls back
    to a sort-merge join if neither side's partitions are small enough.
    """
    spark = rows.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(lookup.count() / LOOKUP_ROWS_PER_PARTITION),
    )
    task_bytes = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
        or JOIN_TASK_BYTES
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": task_bytes,
        # Split skewed partitions early. Switching to a broadcast join after the shuffle can leave a hot key in one task.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield rows.join(lookup, list(on))
