"""Tests for table ingestion, storage and export. The malformed lines and edge-case names are synthetic."""

from decimal import Decimal
from itertools import product

import pytest

from claimwright.operators.audit import verify_copy
from claimwright.plans import inputs, quality
from claimwright.sources.schemas import CORE_TABLES, SchemaMismatchError
from claimwright.sources.tables import read_validated_table, read_table
from claimwright.sources.text_files import read_csv_table
from tests.sample_data import START_TIME, frame, line, member, write_tables
from tests.support import assert_same_rows, read_csv_folder


def with_empty_as_null(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


def test_core_tables_round_trip_through_csv(spark, awkward_dir, small_dir, tmp_path):
    inputs.input_csv_export(spark, small_dir, str(tmp_path))
    inputs.input_csv_export(spark, awkward_dir, str(tmp_path))
    for table in CORE_TABLES:
        exported_df = read_csv_table(
            spark, str(tmp_path), table, quoted_line_breaks=True
        )
        assert_same_rows(
            exported_df.collect(),
            with_empty_as_null(read_table(spark, awkward_dir, table).collect()),
            0,
        )


def test_verify_copy_detects_dropped_leading_zeros(spark):
    source_df, copy_df = (
        frame(spark, "members", [member("A", zip3=zip3)]) for zip3 in ("007", "7")
    )
    with pytest.raises(ValueError, match="copy of members differs"):
        verify_copy("members", source_df, copy_df)


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_special_characters_round_trip_through_csv(spark, tmp_path, line_breaks):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\t",
        "\0",
        "#",
        "é",
        "\ufeff",
        "\u2028",
        *line_breaks,
    ]
    values = {"".join(parts) for parts in product(tokens, repeat=3)} | {
        "null",
        "NaN",
        "\\N",
        "member_id",
        "x" * 50_000,
    }
    claims = [
        line(value, 1, value, "-9999999999999999.99") for value in sorted(values)
    ] + [(None,) * 5] * 2
    data_dir = write_tables(tmp_path, members=[], claims=claims, sdoh=[])

    exported_df = inputs.input_csv_export(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(exported_df.collect(), with_empty_as_null(claims))
    _, rows = read_csv_folder(tmp_path / "out" / "claims.csv")
    assert {row[0] for row in rows} == values


@pytest.mark.parametrize("category", ["lab, imaging", "two\nlines"])
def test_reads_single_file_with_crlf_line_endings(spark, tmp_path, category):
    header = "member_id,plan_year,service_category,paid_amount,service_day"
    (tmp_path / "claims.csv").write_bytes(
        f'{header}\r\nA,1,"{category}",12.5,7\r\n'.encode()
    )
    claims = read_csv_table(
        spark, str(tmp_path), "claims", quoted_line_breaks="\n" in category
    )
    assert claims.collect() == [("A", 1, category, Decimal("12.50"), 7)]


def test_multiline_value_raises_without_quoted_line_breaks_option(spark, tmp_path):
    header = "member_id,plan_year,service_category,paid_amount,service_day\n"
    (tmp_path / "claims.csv").write_text(header + 'A,1,"two\nlines",1,1\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_table(spark, str(tmp_path), "claims").select("member_id").collect()


def test_large_file_is_split_across_partitions(spark, tmp_path, session_settings):
    session_settings({"spark.sql.files.maxPartitionBytes": "10k"})
    header = "member_id,plan_year,service_category,paid_amount,service_day\n"
    (tmp_path / "claims.csv").write_text(
        header + 'A,1,"a ""b"", c",1,1\n' * 5000 + 'B,1,5" needle,1,1\n'
    )
    claims = read_csv_table(spark, str(tmp_path), "claims")
    assert claims.rdd.getNumPartitions() > 8
    assert dict(claims.groupBy("service_category").count().collect()) == {
        'a "b", c': 5000,
        '5" needle': 1,
    }


def test_reordered_columns_are_rejected(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        "member_id,service_day,service_category,paid_amount,plan_year\nA,9,x,1,2\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_table(spark, str(tmp_path), "claims").collect()


CLAIM_LINE_STATUSES = {
    "A,1,pharmacy,10.5,3": "ok",
    '"A","-1","a ""b"", c","-0.01",""': "ok",
    "A,,,,": "ok",
    '"""",999999999,x,9999999999999999.99,0': "ok",
    'A,1,"' + 'x,""' * 20_000 + '",1,1': "ok",
    "A,1,pharmacy,10.5": "bad_layout",
    "A,1,pharmacy,10.5,3,": "bad_layout",
    'A,1,"open,10.5,3': "bad_layout",
    'A,1,mid"dle,10.5,3': "bad_layout",
    'A,1, "padded",10.5,3': "bad_layout",
    " ": "bad_layout",
    '"",Y2,pharmacy,1,1': "no_member",
    "A,+1,pharmacy,1,1": "bad_number",
    "A,1,pharmacy,1.,1": "bad_number",
    "A,1,pharmacy,1.005,1": "bad_number",
    "A,1,pharmacy,1e3,1": "bad_number",
    "A,1,pharmacy,10000000000000000,1": "bad_number",
    "A,1,pharmacy,1,1000000000": "bad_number",
    "A,1,pharmacy,1,1\n": "bad_number",
    "A,１,pharmacy,1,1": "bad_number",
}


def test_claim_lines_are_parsed_or_quarantined(spark, tmp_path):
    raw_lines = [
        *CLAIM_LINE_STATUSES,
        None,
        "",
        "member_id,plan_year,service_category,paid_amount,service_day",
    ]
    data_dir = write_tables(
        tmp_path,
        claim_csv_lines=[
            (line_no, "f", text) for line_no, text in enumerate(raw_lines)
        ],
    )
    for _ in range(2):
        rows = sorted(
            inputs.claim_csv_load(spark, data_dir, str(tmp_path / "out")).collect()
        )

    assert [row.status for row in rows] == list(CLAIM_LINE_STATUSES.values())
    assert rows[1][3:] == ("A", -1, 'a "b", c', Decimal("-0.01"), None)
    assert (
        read_validated_table(
            spark, str(tmp_path / "out" / "accepted"), "claims"
        ).count()
        == 5
    )
    quarantine = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "claims.parquet")
    ).select("line", "status")
    assert_same_rows(
        quarantine.collect(),
        [item for item in CLAIM_LINE_STATUSES.items() if item[1] != "ok"],
    )


def test_member_deduplication_keeps_latest_valid_record(spark, tmp_path):
    raw_lines = [
        f"A,{age},F,{plan},007,12,0,0,0,0,0,0"
        for age, plan in [(30, "HMO"), (31, "PPO"), ("old", "EPO")]
    ]
    rows = [(line_no, "f", text) for line_no, text in enumerate(raw_lines)]
    data_dir = write_tables(tmp_path, member_csv_lines=rows, claim_csv_lines=[])
    report = quality.raw_extract_measures(spark, data_dir, str(tmp_path / "out"))

    assert {row.plan_type for row in report.collect()} == {"PPO"}
    members = read_table(spark, str(tmp_path / "out" / "accepted"), "members")
    assert members.collect() == [member("A", 31, "F", "PPO", "007")]
    quarantine = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "members.parquet")
    ).select("line", "status")
    assert sorted(quarantine.collect()) == [
        (raw_lines[0], "superseded"),
        (raw_lines[2], "bad_number"),
    ]


def test_audit_reports_all_schema_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path, members=[], claims=[])
    invalid_df = spark.range(1).selectExpr(
        "int(id) AS zip3", "0D AS adi_proxy", "0D AS surplus"
    )
    invalid_df.write.parquet(f"{data_dir}/sdoh.parquet")
    expected_message = (
        "access_rate is missing; surplus is not declared; zip3 is int, not string"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        inputs.input_audit(spark, data_dir)


def test_extracts_are_partitioned_by_plan(spark, awkward_dir, small_dir, tmp_path):
    inputs.plan_claim_extracts(spark, small_dir, str(tmp_path))
    plans = {
        row.plan_type
        for row in inputs.plan_claim_extracts(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    partition_dirs = list((tmp_path / "plan_extracts.parquet").glob("extract=*"))
    plan_rows = [
        spark.read.parquet(str(path)).select("plan_type").distinct().collect()
        for path in partition_dirs
    ]
    assert {None, "", "HMO", "hmo", "HMO "} <= plans
    assert len({path.name.lower() for path in partition_dirs}) == len(plans)
    assert {row.plan_type for [row] in plan_rows} == plans


def test_claim_history_is_partitioned_by_year_and_fully_overwritten(
    spark, awkward_dir, tmp_path, session_settings
):
    session_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    inputs.claims_union(spark, awkward_dir, str(tmp_path / "out"))
    data_dir = write_tables(
        tmp_path,
        claims=[line("A", 1)],
        late_claims=[(1, START_TIME, *line("A", 2))] * 2,
    )
    assert inputs.claims_union(spark, data_dir, str(tmp_path / "out")).count() == 2
    partition_dirs = (tmp_path / "out" / "claim_history.parquet").glob("plan_year=*")
    assert sorted(path.name for path in partition_dirs) == [
        "plan_year=1",
        "plan_year=2",
    ]
