import pytest
from pyspark.sql import functions as F

from claimwright.sources import versioned
from claimwright.sources.tables import create_small_dataframe
from claimwright.sources.versioned import (
    VERSION,
    VersionedTable,
    sum_by_key,
    keep_latest_by_key,
)

SCHEMA = "key string, value bigint"


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (sum_by_key("key"), {"always": 10, None: 4, "once": 1}),
        (keep_latest_by_key("key"), {"always": 4, None: None, "once": 1}),
    ],
)
def test_replays_and_compaction_preserve_table_contents(
    spark, tmp_path, merge, expected
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, merge, compact_every=2)
    assert table.read().isEmpty()
    for version in (0, 0, 1, 1, 2, 2, 3, 3, 4, 4):
        rows = [
            ("always", version),
            (None, None if version == 4 else 1),
            *([("once", 1)] if version == 0 else []),
        ]
        table.apply(version, create_small_dataframe(spark, rows, SCHEMA))
    assert dict(table.read().collect()) == expected
    assert table.unmerged(range(5)).select(VERSION).distinct().count() == 2


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    df = spark.range(4, numPartitions=4).selectExpr("'k' AS key", "id AS value")
    table.apply(0, df)
    with pytest.raises(Exception, match="stopped"):
        table.apply(1, df.filter(F.assert_true(F.col("value") < 3, "stopped").isNull()))
    assert (table.next_version(), table.read().count()) == (1, 4)
    table.apply(1, df)
    assert table.read().count() == 8


def test_rejects_stale_version_after_checkpoint_loss(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    df = create_small_dataframe(spark, [("k", 1)], SCHEMA)
    table.apply(0, df)
    table.apply(1, df)
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.apply(0, df)
    assert table.read().count() == 2


def test_appends_are_compacted_and_old_versions_are_not_listed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_RANGE", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    for version in range(7):
        table.apply(version, create_small_dataframe(spark, [("k", version)], SCHEMA))
    listed_ranges = []
    original_finished_outputs = versioned.finished_outputs

    def record_listing(session, folder):
        listed_ranges.append(int(folder.rpartition("-")[2]))
        return original_finished_outputs(session, folder)

    monkeypatch.setattr(versioned, "finished_outputs", record_listing)
    assert sorted(row.value for row in table.read().collect()) == list(range(7))
    assert listed_ranges == [6, 4]


def test_tiered_compaction_skips_large_batch_until_newer_batches_exceed_its_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_RANGE", 4)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_every=3, tiered=True)
    batch_sizes = {}

    def append_batch(n_rows):
        version = len(batch_sizes)
        batch_sizes[str(version)] = n_rows
        table.apply(
            version,
            spark.range(0, n_rows, 1, 1).selectExpr(
                f"'{version}' AS key", "xxhash64(id) AS value"
            ),
        )
        return set(table.read().inputFiles())

    large_batch_files = append_batch(20_000)
    for _ in range(8):
        assert large_batch_files < (files := append_batch(10)) and len(files) <= 5
    assert dict(table.read().groupBy("key").count().collect()) == batch_sizes
    assert large_batch_files < append_batch(30_000)
    assert len(files := append_batch(10)) == 2 and not large_batch_files & files
    assert dict(table.read().groupBy("key").count().collect()) == batch_sizes
