"""Parse raw CSV lines and feeds into typed rows, with a status column that records any rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from claimwright.functions.csv_text import (
    unquote_field,
    is_plain_number,
    split_raw_fields,
)
from claimwright.operators.joins import lookup_join
from claimwright.sources.schemas import CLAIMS, MEMBERS
from claimwright.sources.workspace import materialize

OK = "ok"
LINE_ERRORS = BAD_LAYOUT, NO_MEMBER, BAD_NUMBER = (
    "bad_layout",
    "no_member",
    "bad_number",
)
SUPERSEDED = "superseded"


def is_accepted() -> Column:
    return F.col("status") == OK


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate raw lines against a schema, skipping empty lines and headers anywhere in the input.

    ``status`` is the first match among 'bad_layout', 'no_member', 'bad_number' and 'ok'. Accepted rows have
    typed values; rejected rows retain their raw ``line``. Values are not trimmed or case-folded.
    """
    line = F.col("line")
    # Use a generator so the split runs once per line; as a plain column, a later filter would re-evaluate it per field.
    records = lines.filter(~line.isin("", ",".join(schema.names))).withColumn(
        "fields", F.explode(F.array(split_raw_fields(line, len(schema))))
    )
    parsed = records.withColumns(
        {
            name: unquote_field(F.get("fields", index))
            for index, name in enumerate(schema.names)
        }
    )

    status = F.when(F.col("fields").isNull(), BAD_LAYOUT).when(
        F.col("member_id").isNull(), NO_MEMBER
    )
    for field in schema:
        if isinstance(field.dataType, NumericType):
            status = status.when(
                ~is_plain_number(F.col(field.name), field.dataType), BAD_NUMBER
            )
    typed = (
        F.when(is_accepted(), F.col(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return parsed.withColumn("status", status.otherwise(OK)).select(
        "record_id", "file_name", "status", *typed, "line"
    )


def validate_claim_lines(lines: DataFrame) -> DataFrame:
    """Run ``parse_lines`` on claims and materialize the result. Identical lines are kept as separate claims."""
    parsed = parse_lines(lines, CLAIMS)
    return materialize(parsed.withColumn("line", F.when(~is_accepted(), F.col("line"))))


def validate_member_lines(lines: DataFrame) -> DataFrame:
    """Run ``parse_lines`` on the roster, marking all but the last of each member's valid lines as 'superseded'."""
    parsed = materialize(parse_lines(lines, MEMBERS))
    # Join back on the unique record ID to avoid skew from members with many records.
    latest_records = (
        parsed.filter(is_accepted())
        .groupBy("member_id")
        .agg(F.max("record_id").alias("record_id"))
    )
    is_superseded = is_accepted() & F.col("is_last").isNull()
    return (
        parsed.join(
            latest_records.select("record_id", F.lit(True).alias("is_last")),
            "record_id",
            "left",
        )
        .withColumn(
            "status", F.when(is_superseded, SUPERSEDED).otherwise(F.col("status"))
        )
        .withColumns(
            {name: F.when(is_accepted(), F.col(name)) for name in MEMBERS.names}
        )
        .drop("is_last")
    )


def with_intake_status(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``status`` ('no_member', 'unknown_member' or 'ok') and the member's ``plan_type``."""
    roster = members.select("member_id", F.lit(OK).alias("status"), "plan_type")
    rejection_reason = F.when(F.col("member_id").isNull(), NO_MEMBER).otherwise(
        "unknown_member"
    )
    return lookup_join(lines, roster, ["member_id"], "left").select(
        *lines.columns,
        F.coalesce("status", rejection_reason).alias("status"),
        "plan_type"
    )


def claim_history(claims: DataFrame, late_claims: DataFrame) -> DataFrame:
    """Union claims with deduplicated late-arriving claims, tagging each line with its ``source``."""
    # Rows with the same line ID are exact duplicates, so distinct() deduplicates them without a sort.
    late_lines = late_claims.select("line_id", *CLAIMS.names).distinct()
    return claims.select(F.lit("claims").alias("source"), *CLAIMS.names).unionByName(
        late_lines.select(F.lit("late_claims").alias("source"), *CLAIMS.names)
    )
