"""CSV export must scan each input once and still detect a corrupted copy. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from claimwright.plans import inputs
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import read_tables
from claimwright.sources.text_files import write_csv
from tests.sample_data import line, member, write_tables
from tests.support import count_scanned_rows

EDGE_CASE_MEMBERS = [
    member("A", zip3="007"),
    member("A", zip3="007"),
    member("", plan_type=""),
    (None,) * 12,
]
EDGE_CASE_AREAS = [("007", float("nan"), -0.0, float("inf"), None), (None,) * 5]


def test_export_scans_each_input_and_output_once(spark, small_dir, tmp_path):
    n_rows = sum(df.count() for df in read_tables(spark, small_dir, *CORE_TABLES))
    n_scanned = count_scanned_rows(
        spark,
        lambda: inputs.input_csv_export(spark, small_dir, str(tmp_path)).collect(),
    )
    # Listing the output files adds one scanned row per file.
    assert n_scanned == 2 * n_rows + len(list(tmp_path.glob("*/part-*")))


@pytest.mark.parametrize(
    ("members", "sdoh"),
    [(EDGE_CASE_MEMBERS, EDGE_CASE_AREAS), ([], [])],
    ids=["odd", "empty"],
)
def test_valid_export_passes_verification(spark, tmp_path, members, sdoh):
    data_dir = write_tables(tmp_path, members=members, claims=[line("A")], sdoh=sdoh)
    assert inputs.input_csv_export(
        spark, data_dir, str(tmp_path / "out")
    ).collect() == [line("A")]


def test_exports_table_with_no_data_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, claims=[line("A")], sdoh=[])
    (tmp_path / "members.parquet").mkdir()
    assert inputs.input_csv_export(
        spark, data_dir, str(tmp_path / "out")
    ).collect() == [line("A")]


@pytest.mark.parametrize("table", ["members", "sdoh"])
@pytest.mark.parametrize("zip3", ["'7'", "NULL"])
def test_corrupted_export_fails_verification(spark, tmp_path, monkeypatch, table, zip3):
    def write_corrupted_csv(df, path):
        write_csv(
            (
                df.withColumn("zip3", F.expr(f"string({zip3})"))
                if f"/{table}.csv" in path
                else df
            ),
            path,
        )

    monkeypatch.setattr(inputs, "write_csv", write_corrupted_csv)
    data_dir = write_tables(
        tmp_path, members=EDGE_CASE_MEMBERS, claims=[], sdoh=EDGE_CASE_AREAS
    )
    with pytest.raises(ValueError, match=f"copy of {table} differs"):
        inputs.input_csv_export(spark, data_dir, str(tmp_path / "out"))
