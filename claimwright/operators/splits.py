"""Reproducible, exactly stratified train/test splits and cross-validation folds.

Members of each label are ordered by a seeded hash of their ID and split at exact positions. Only the boundary
rows are looked up: a histogram of the hashes identifies the bucket containing each boundary, and only that bucket
is sorted. Members are then assigned by comparison with the boundaries, so the full dataset is never shuffled and
the result is independent of row order.
"""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimwright.functions.numeric import as_fraction
from claimwright.session import get_shuffle_partitions
from claimwright.vocabulary import SEED

TEST_SHARE = 0.25
LABELS = (0, 1)


class _StratifiedOrder:
    """A pseudo-random ordering of members within each 0/1 ``label``, indexed by consecutive hash bucket sizes."""

    def __init__(self, labeled_df: DataFrame, seed: int):
        self.draw = F.xxhash64("member_id", F.lit(seed).cast("bigint"))
        bucket = F.shiftright(
            self.draw, 62 - get_shuffle_partitions(labeled_df.sparkSession).bit_length()
        )
        self.members = labeled_df.filter(F.col("label").isin(*LABELS)).select(
            "label", "member_id", self.draw.alias("draw"), bucket.alias("bucket")
        )
        self.bucket_sizes = {label: {} for label in LABELS}
        for label, bucket_id, size in sorted(
            self.members.groupBy("label", "bucket").count().collect()
        ):
            self.bucket_sizes[label][bucket_id] = size

    def size(self, label: int) -> int:
        return sum(self.bucket_sizes[label].values())

    def cuts_passed(self, boundaries: Iterable[tuple[int, int]]) -> Column:
        """Count the split boundaries at or before each member. A boundary is a (label, zero-based position) pair."""
        locations = [
            self._locate(label, position)
            for label, position in boundaries
            if position < self.size(label)
        ]
        n_crossed = F.lit(0)
        for boundary in self._members_at(locations):
            tie_break = (self.draw == boundary.draw) & (
                F.col("member_id") >= boundary.member_id
            )
            n_crossed += (
                (F.col("label") == boundary.label)
                & ((self.draw > boundary.draw) | tie_break)
            ).cast("int")
        return n_crossed

    def _locate(self, label: int, position: int) -> tuple[int, int, int]:
        """Convert a position in a label's ordering to (label, bucket, offset within the bucket)."""
        for bucket, size in self.bucket_sizes[label].items():
            if position < size:
                return label, bucket, position
            position -= size
        raise IndexError(f"label {label} has only {self.size(label)} members")

    def _members_at(self, locations: list[tuple[int, int, int]]) -> list[Row]:
        if not locations:
            return []
        bucket_window = Window.partitionBy("label", "bucket").orderBy(
            "draw", "member_id"
        )
        rows = (
            self.members.filter(
                " OR ".join(
                    "label = {} AND bucket = {}".format(*location[:2])
                    for location in locations
                )
            )
            .withColumn("place", F.row_number().over(bucket_window) - 1)
            .filter(
                " OR ".join(
                    "label = {} AND bucket = {} AND place = {}".format(*location)
                    for location in locations
                )
            )
            .collect()
        )
        rows_by_location = {(row.label, row.bucket, row.place): row for row in rows}
        return [rows_by_location[location] for location in locations]


def with_split(
    labeled_df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for ``ceil(test_share * N)`` of the N members, stratified by label, otherwise 'train'."""
    order = _StratifiedOrder(labeled_df, seed)
    n_members = order.size(0) + order.size(1)
    n_test = math.ceil(as_fraction(test_share) * n_members)
    test_positives = round(Fraction(order.size(1) * n_test, max(n_members, 1)))
    is_test = (
        order.cuts_passed([(0, n_test - test_positives), (1, test_positives)]) == 0
    )
    return labeled_df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_folds(labeled_df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a one-based ``fold``. Each label's member count differs by at most one across folds."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    order = _StratifiedOrder(labeled_df, seed)
    boundaries = (
        (label, order.size(label) * fold // n_folds)
        for label in LABELS
        for fold in range(1, n_folds)
    )
    return labeled_df.withColumn("fold", 1 + order.cuts_passed(boundaries))


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == "train")


def holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == "test")
