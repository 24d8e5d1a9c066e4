"""Strict validation of individual CSV records.

Spark's CSV reader repairs stray quotes and parses numbers leniently. A load that must quarantine such
lines needs to detect them, so these expressions apply RFC 4180 to the raw text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def split_raw_fields(line: Column, n_fields: int) -> Column:
    """Split a record into fields, keeping quotes. Return null unless it is well formed with ``n_fields`` fields."""
    is_well_formed = line.rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){{{n_fields - 1}}}\z")
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(
        is_well_formed,
        F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ",")),
    )


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def is_plain_number(text: Column, data_type: DataType) -> Column:
    """Check that the text is ASCII digits, with an optional minus sign and decimal point, and fits the type exactly."""
    if isinstance(data_type, IntegerType):
        pattern = "[0-9]{1,9}"
    elif isinstance(data_type, DecimalType) and data_type.scale:
        pattern = rf"[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        raise TypeError(f"no number format is defined for {data_type.simpleString()}")
    return text.rlike(rf"\A-?{pattern}\z")
