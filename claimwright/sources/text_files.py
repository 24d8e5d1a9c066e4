"""Readers and writers for CSV and JSON, the interchange formats for inputs and reports."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.sources.csv_records import read_records
from claimwright.sources.filesystem import get_largest_file_bytes
from claimwright.sources.schemas import TABLES, SchemaMismatchError, find_header_errors

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved as part of the value.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, the parser defaults this to NUL and drops that character from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file up to this size is cheapest to read in a single task. Output files are kept small.
MAX_UNSPLIT_BYTES = 256 * 1024**2
MAX_CSV_ROWS_PER_FILE = 1_000_000

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``. A sorted DataFrame keeps its order across the part files."""
    frame.write.mode("overwrite").options(
        **_CSV_DIALECT, maxRecordsPerFile=MAX_CSV_ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. Empty strings become null; invalid headers or values raise.

    A line break inside a value also raises unless ``quoted_line_breaks`` is set. Very large files are split across
    tasks in both modes, but multiline mode must first materialize their lines, which must end in LF or CRLF.
    """
    if quoted_line_breaks and get_largest_file_bytes(spark, path) > MAX_UNSPLIT_BYTES:
        return _parse_records(
            read_records(spark, path),
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    # With column pruning enabled, the parser does not detect a record that is split across lines.
    return reader.option("columnPruning", False).csv(path, multiLine=quoted_line_breaks)


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse raw CSV records into columns, validating each header against the schema case-insensitively."""
    record = F.col("record")
    error_message = F.concat(
        F.lit("CSV header does not conform to the schema: "),
        F.left(record, F.lit(1_000)),
    )
    is_valid_header = record.rlike(f"(?i){_build_header_pattern(schema)}")
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(is_valid_header, False)
        .otherwise(F.raise_error(error_message))
    )
    parsed_record = F.from_csv(
        record, schema.toDDL(), _CSV_DIALECT | {"mode": "FAILFAST"}
    )
    # The inline generator ensures each record is parsed only once, regardless of downstream filters.
    return records.filter(is_data).select(F.inline(F.array(parsed_record)))


def _build_header_pattern(schema: StructType) -> str:
    columns_pattern = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in schema.names)
    return rf"\A{columns_pattern}\z"


def csv_table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.csv"


def read_csv_table(
    spark: SparkSession, folder: str, table: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read the input table stored as ``<table>.csv`` in a folder."""
    return read_csv(
        spark, csv_table_path(folder, table), TABLES[table], quoted_line_breaks
    )


def read_csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's first non-blank line as ``(file, header)``. Only the first split of each file is read."""
    lines = spark.read.text(path).filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    indexed_lines = lines.select(
        "_metadata.file_path",
        "value",
        F.monotonically_increasing_id().alias("position"),
    )
    header = F.ltrim(F.min_by("value", "position"), F.lit(BYTE_ORDER_MARK))
    return indexed_lines.groupBy("file_path").agg(header).toDF("file", "header")


def validate_csv_table(
    spark: SparkSession, folder: str, table: str, quoted_line_breaks: bool = False
) -> None:
    """Raise ``SchemaMismatchError`` unless every header matches the schema and every value casts to its column type."""
    path = csv_table_path(folder, table)
    schema = TABLES[table]
    invalid_headers = read_csv_headers(spark, path).filter(
        ~F.col("header").rlike(_build_header_pattern(schema))
    )
    n_invalid, example = invalid_headers.agg(
        F.count("*"), F.min(F.struct("file", "header"))
    ).first()
    if n_invalid:
        errors = "; ".join(
            find_header_errors(table, next(csv.reader([example.header])))
        )
        raise SchemaMismatchError(
            f"{table}: wrong header in {n_invalid} of the files, first in {example.file}: {errors}"
        )

    raw_df = read_csv(
        spark,
        path,
        ", ".join(f"{name} string" for name in schema.names),
        quoted_line_breaks,
    )
    n_failed_casts = (
        F.count(field.name) - F.count(F.col(field.name).try_cast(field.dataType))
        for field in schema
    )
    failures = zip(schema, raw_df.agg(*n_failed_casts).first())
    if errors := [
        f"{field.name} is not {field.dataType.simpleString()} in {n} rows"
        for field, n in failures
        if n
    ]:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def write_json(frame: DataFrame, path: str) -> None:
    """Overwrite the JSON folder at ``path`` with one object per row, including null fields."""
    frame.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON folder with an explicit schema, failing on malformed records."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
