"""Tests for splitting multiline CSV files. All test data is synthetic, and some is deliberately malformed."""

import csv
import io
import random
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwright.plans import inputs, quality, quality_sql
from claimwright.sources import csv_records, text_files
from claimwright.sources.schemas import CLAIMS
from claimwright.sources.tables import MultilineFolder
from claimwright.sources.text_files import read_csv
from tests.support import assert_matches_sql, assert_same_rows

HEADER = ",".join(CLAIMS.names)
NOTES_SCHEMA = "number int, first string, second string"


@pytest.fixture
def tiny_splits(session_settings, monkeypatch):
    """Force every file to be split, with many split and Arrow batch boundaries falling inside values."""
    monkeypatch.setattr(text_files, "MAX_UNSPLIT_BYTES", 0)
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )


def as_csv(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([("number", "first", "second"), *rows])
    return buffer.getvalue()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text('a,"é ', max_size=6), min_size=1, max_size=12), st.integers(1, 5)
)
def test_record_boundaries_match_stdlib_csv_parser(lines, batch_size):
    def get_record_end_lines(first_line):
        reader = csv.reader(f"{line}\n" for line in [first_line, *lines[1:], ""])
        return {reader.line_num for _ in reader} - {len(lines) + 1}

    table = pa.table(
        {"file": [7] * len(lines), "split": [0] * len(lines), "text": lines}
    )
    segments = pa.Table.from_batches(
        csv_records._scan_splits(table.to_batches(batch_size))
    ).to_pylist()
    assert "\n".join(segment["text"] for segment in segments) == "\n".join(lines)
    line_segments = [
        segment for segment in segments for _ in segment["text"].split("\n")
    ]
    for start_state, prefix in (("if_plain", ""), ("if_quoted", '"')):
        actual = {
            line_no
            for line_no, segment in enumerate(line_segments, 1)
            if not segment[start_state]["ends_quoted"]
        }
        assert actual == get_record_end_lines(prefix + lines[0])


def test_parser_state_resets_for_each_split_in_task():
    batch = pa.record_batch(
        {"file": [1, 1, 1, 2], "split": [0, 0, 9, 9], "text": ["a", '"b', '"c', "d"]}
    )
    segments = pa.Table.from_batches(csv_records._scan_splits([batch]))
    states = [tuple(state.values()) for state in segments["if_plain"].to_pylist()]
    assert states == [
        (1, False, False),
        (2, False, True),
        (1, False, True),
        (1, False, False),
    ]


def test_split_and_unsplit_reads_return_same_rows(
    spark, tmp_path, tiny_splits, monkeypatch
):
    tokens = ["", "a", " ", ",", '"', "\\", "\0", "#", "é", " ", "\n", "\n\n"]
    values = sorted({"".join(parts) for parts in product(tokens, repeat=3)})
    # These values span entire splits, and their embedded lines look like valid records.
    values += ["1,looks like,a record\n" * 600, '2,"quoted",""\n' * 800, "x" * 10_000]
    rows = list(
        zip(range(len(values)), values, random.Random(1).sample(values, len(values)))
    )
    rows += [rows[200]] * 3 + [(None, "", "")] * 2
    (tmp_path / "unix.csv").write_bytes(
        as_csv(rows[::2], lineterminator="\n").encode() + b'\n-1,"a\r\nb\r",5" pin'
    )
    (tmp_path / "windows.csv").write_bytes(
        as_csv(rows[1::2], quoting=csv.QUOTE_ALL).encode() + b'\r\n-2,"a\r\nb",'
    )
    (tmp_path / "headed.csv").write_bytes(as_csv([]).upper().encode())
    (tmp_path / "empty.csv").touch()
    expected = [
        (number, first or None, second or None) for number, first, second in rows
    ]
    expected += [(-1, "a\r\nb\r", '5" pin'), (-2, "a\nb", None)]

    split_df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, quoted_line_breaks=True)
    monkeypatch.setattr(text_files, "MAX_UNSPLIT_BYTES", 2**30)
    unsplit_df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, quoted_line_breaks=True)
    assert split_df.schema == unsplit_df.schema
    for df in (split_df, unsplit_df):
        assert_same_rows(df.collect(), expected)


def test_multiline_file_is_split_across_tasks(
    spark, tmp_path, tiny_splits, as_if_large
):
    lines = 'A,1,5" needle,1.50,1\n' + 'A,1,"two\nlines",1.50,1\n' * 2
    (tmp_path / "claims.csv").write_text(
        f"{HEADER}\n{lines * 700}", encoding="utf-8-sig"
    )
    claims = read_csv(spark, f"{tmp_path}/claims.csv", CLAIMS, quoted_line_breaks=True)
    rows = claims.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        ("A", 1, category, Decimal("1.50"), 1)
        for category in ('5" needle', "two\nlines", "two\nlines")
    ]
    assert_same_rows([row[:-1] for row in rows], expected * 700)
    assert len({row.task for row in rows}) > 8


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (f"{','.join(reversed(CLAIMS.names))}\n1,1,x,1,1\n", "header does not conform"),
        (f"{HEADER}\nA,Y2,x,1,1\n", "MALFORMED"),
        (f'{HEADER}\nA,1,"cut\nshort"\n', "MALFORMED"),
        (
            f'{HEADER}\nA,1,x,1,1\nA,1,"open,1,1\n' + "A,1,x,1,1\n" * 900,
            "record 3 has 9014 bytes; is a quote left",
        ),
    ],
    ids=["header", "value", "layout", "quote"],
)
def test_malformed_file_raises(
    spark, tmp_path, tiny_splits, monkeypatch, content, complaint
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 5_000)
    (tmp_path / "claims.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), CLAIMS, quoted_line_breaks=True).select(
            "member_id"
        ).collect()


def test_job_matches_sql_on_split_files(spark, small_dir, tmp_path, monkeypatch):
    inputs.export_tables(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(text_files, "MAX_UNSPLIT_BYTES", 0)
    assert_matches_sql(
        quality.visit_matrix(spark, MultilineFolder(tmp_path)),
        small_dir,
        quality_sql.VISIT_MATRIX_SQL,
    )
