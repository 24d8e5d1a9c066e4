"""Explicit schemas for the input tables. Schemas are never inferred, so zip codes keep their leading zeros."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimwright.vocabulary import AREA_INDICES, CONDITION_FLAGS


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


MEMBERS = _build_schema(
    member_id=StringType(),
    age=IntegerType(),
    sex=StringType(),
    plan_type=StringType(),
    zip3=StringType(),
    months_enrolled_y1=IntegerType(),
    **dict.fromkeys(CONDITION_FLAGS, IntegerType()),
)
CLAIMS = _build_schema(
    member_id=StringType(),
    plan_year=IntegerType(),
    service_category=StringType(),
    paid_amount=DecimalType(18, 2),
    service_day=IntegerType(),
)
SDOH = _build_schema(zip3=StringType(), **dict.fromkeys(AREA_INDICES, DoubleType()))
LATE_CLAIMS = _build_schema(
    line_id=LongType(), received_at=TimestampType(), **_get_column_types(CLAIMS)
)
MEMBER_UPDATES = _build_schema(
    update_id=LongType(),
    changed_at=TimestampType(),
    change_type=StringType(),
    **_get_column_types(MEMBERS),
)
CSV_LINES = _build_schema(
    record_id=LongType(), file_name=StringType(), line=StringType()
)
EXTERNAL_SCORES = _build_schema(
    member_id=StringType(), model=StringType(), score=DoubleType()
)
HINGE_TERMS = _build_schema(
    term_id=LongType(),
    model=StringType(),
    feature=StringType(),
    knot=DoubleType(),
    direction=IntegerType(),
    weight=DoubleType(),
)

TABLES = {
    "members": MEMBERS,
    "claims": CLAIMS,
    "sdoh": SDOH,
    "late_claims": LATE_CLAIMS,
    "member_updates": MEMBER_UPDATES,
    "member_csv_lines": CSV_LINES,
    "claim_csv_lines": CSV_LINES,
    "external_scores": EXTERNAL_SCORES,
    "hinge_terms": HINGE_TERMS,
}

# Columns that identify a loaded row's source. Any table may include them in addition to its declared columns.
LINEAGE_COLUMNS = ("record_id", "file_name")

# The yearly job's input tables, in the order its operators expect them.
CORE_TABLES = ("members", "claims", "sdoh")


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing any missing, unexpected or mistyped columns in a table."""
    expected_types = _get_column_types(TABLES[table])
    actual_types = _get_column_types(actual_schema)
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is not declared"
        for name in actual_types
        if name not in (*expected_types, *LINEAGE_COLUMNS)
    ]
    errors += [
        f"{name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
        for name, data_type in expected_types.items()
        if actual_types.get(name, data_type) != data_type
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def find_header_errors(table: str, header_columns: list[str]) -> list[str]:
    """Return the errors in a CSV header known not to match the schema. Values are read by position, so order matters."""
    expected_columns = TABLES[table].names
    errors = [
        f"{name} is missing" for name in expected_columns if name not in header_columns
    ]
    if len(errors) == len(expected_columns):
        # The line is most likely a member record rather than a header, so it must not leak into logs.
        return ["the first line names none of the declared columns"]
    errors += [
        f"{name!r} is not declared"
        for name in header_columns
        if name not in expected_columns
    ]
    return errors or [
        f"the columns must stand once each, in the order {', '.join(expected_columns)}"
    ]
