"""Tests for the CSV input audits. All CSV lines are synthetic, and many are deliberately malformed."""

import pytest

from claimwright.cli import main
from claimwright.plans import inputs, inputs_sql
from claimwright.sources.schemas import (
    CLAIMS,
    CORE_TABLES,
    MEMBERS,
    TABLES,
    SchemaMismatchError,
)
from claimwright.sources.tables import MultilineFolder
from tests.sample_data import write_tables
from tests.support import assert_matches_sql

CLAIM_HEADER = ",".join(CLAIMS.names)
MEMBER_HEADER = ",".join(MEMBERS.names)


@pytest.fixture
def csv_dir(tmp_path):
    """Create a directory with a CSV file per core table, each with a header, and a single claim row."""
    for table in CORE_TABLES:
        (tmp_path / f"{table}.csv").mkdir()
        rows = "A,1,pharmacy,5.00,3\n" * (table == "claims")
        (tmp_path / f"{table}.csv" / "first.csv").write_text(
            f"{','.join(TABLES[table].names)}\n{rows}"
        )
    return tmp_path


@pytest.mark.parametrize("job", [inputs.input_audit, inputs.csv_delivery_audit])
def test_csv_audit_matches_parquet_audit(spark, small_dir, tmp_path, job):
    inputs.export_tables(spark, small_dir, str(tmp_path))
    assert_matches_sql(job(spark, str(tmp_path)), small_dir, inputs_sql.INPUT_AUDIT_SQL)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            CLAIM_HEADER.replace("plan_year", "Plan_Year"),
            "second.csv: plan_year is missing; 'Plan_Year' is not",
        ),
        (
            ",".join(reversed(CLAIMS.names)),
            "second.csv: the columns must stand once each",
        ),
        (
            "B,1,pharmacy,5.00,3",
            "second.csv: the first line names none of the declared columns$",
        ),
        (
            f"{CLAIM_HEADER}\nB,Y2,x,$5,3\nB,Y1,x,,3",
            r"plan_year is not int in 2 rows; paid_amount is not decimal",
        ),
    ],
)
def test_schema_mismatch_in_any_file_raises_descriptive_error(
    spark, csv_dir, content, complaint
):
    (csv_dir / "claims.csv" / "second.csv").write_text(content)
    with pytest.raises(SchemaMismatchError, match=f"^claims: .*{complaint}"):
        inputs.input_audit(spark, str(csv_dir))


def test_header_is_read_only_from_first_file_split(spark, csv_dir, session_settings):
    session_settings({"spark.sql.files.maxPartitionBytes": "8000"})
    quoted_header = ",".join(f'"{name}"' for name in CLAIMS.names)
    (csv_dir / "claims.csv" / "second.csv").write_text(
        quoted_header + "\r\nB,2,other,1,1" * 2_000, encoding="utf-8-sig"
    )
    assert ("claims", "repeats", 2_001, 1_999) in inputs.input_audit(
        spark, str(csv_dir)
    ).collect()


def test_jobs_read_multiline_csv_when_enabled(spark, csv_dir):
    (csv_dir / "claims.csv" / "second.csv").write_text(
        f'{CLAIM_HEADER}\nB,1,"two\nlines",1.50,9\n'
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        inputs.distinct_segments(spark, str(csv_dir)).collect()
    main(
        [
            "distinct_segments",
            str(csv_dir),
            "--quoted-line-breaks",
            "--save",
            f"{csv_dir}/segments",
        ]
    )
    assert {
        row.value for row in spark.read.parquet(f"{csv_dir}/segments").collect()
    } == {"pharmacy", "two\nlines"}
    assert ("claims", "service_category", 2, 1) in inputs.input_audit(
        spark, MultilineFolder(csv_dir)
    ).collect()


def test_delivery_audit_matches_hand_computed_results(spark, tmp_path):
    flags = "0,0,0,0,0,0"
    member_lines = [
        MEMBER_HEADER,
        f"A,40,F,HMO,001,12,{flags}",
        f"B,130,F,HMO,002,12,{flags}",
        f"A,41,F,PPO,001,12,{flags}",
    ]
    claim_files = {
        "a.csv": [
            CLAIM_HEADER,
            "A,1,pharmacy,5.0,3",
            "A;1",
            ",1,pharmacy,5,3",
            "A,Y2,pharmacy,5,3",
            "C,3,x,-1,0",
        ],
        "A.csv": ['"A",01,pharmacy,5.00,3', CLAIM_HEADER, "A,1,pharmacy,5,3"],
        "empty.csv": [None],
    }
    claim_lines = [
        (file_name, text) for file_name, lines in claim_files.items() for text in lines
    ]
    data_dir = write_tables(
        tmp_path,
        member_csv_lines=[
            (line_id, "m.csv", text) for line_id, text in enumerate(member_lines)
        ],
        claim_csv_lines=[
            (line_id, *row) for line_id, row in enumerate(claim_lines, 10)
        ],
        sdoh=[("001", 0.1, 0.1, 0.1, 0.1)],
    )
    for _ in range(2):
        rows = inputs.csv_delivery_audit(spark, data_dir, f"{tmp_path}/out").collect()
    assert (
        len(rows)
        == 11 + 3 * 10
        == spark.read.parquet(f"{tmp_path}/out/delivery_audit.parquet").count()
    )
    assert {
        row[1:3]: row[3:]
        for row in rows
        if row.failed or row.first_failed_id is not None
    } == {
        ("m.csv", "superseded"): (3, 1, 1),
        ("m.csv", "age"): (2, 1, 2),
        ("m.csv", "zip3"): (2, 1, 2),
        ("a.csv", "bad_layout"): (5, 1, 12),
        ("a.csv", "no_member"): (5, 1, 13),
        ("a.csv", "bad_number"): (5, 1, 14),
        **{("a.csv", name): (2, 1, 15) for name in CLAIMS.names},
        ("A.csv", "header"): (1, 1, 16),
        ("A.csv", "repeats"): (2, 2, 16),
        ("empty.csv", "header"): (1, 1, 19),
    }
    assert sum(row.checked for row in rows if row.file_name == "empty.csv") == 1
