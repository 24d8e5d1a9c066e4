"""Per-file audit of a raw CSV delivery, so the sender can be told what to fix and where.

Malformed lines are counted instead of failing the job, and all other lines are validated. Files of any size are
processed in parallel and pre-aggregated to one row of counts per file and task before the final shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.audit import claim_rules, member_rules, with_area_known
from claimwright.operators.ingest import (
    LINE_ERRORS,
    SUPERSEDED,
    validate_member_lines,
    is_accepted,
    parse_lines,
)
from claimwright.operators.joins import lookup_join
from claimwright.sources.schemas import CLAIMS, TABLES
from claimwright.sources.workspace import store


def audit_delivery(
    member_lines: DataFrame, claim_lines: DataFrame, sdoh: DataFrame
) -> DataFrame:
    """Return ``(table_name, file_name, check_name, checked, failed, first_failed_id)`` for every file and check.

    The 'header' check validates a file's first line. Each rejection reason is checked on all records, while the input
    audit rules apply only to accepted records. Referential integrity and duplicates are checked across files.
    """
    members = store(validate_member_lines(member_lines).drop("line"))
    claims = store(parse_lines(claim_lines, CLAIMS).drop("line"))
    member_lookup = members.filter(is_accepted()).select(
        "member_id", F.lit(True).alias("is_known")
    )
    # Join back on the unique record ID to avoid skew from heavily duplicated lines.
    deduplicated_claims = (
        claims.filter(is_accepted())
        .groupBy(*CLAIMS.names)
        .agg(F.min("record_id").alias("record_id"))
    )
    enriched_claims = lookup_join(claims, member_lookup, ["member_id"], "left").join(
        deduplicated_claims.select("record_id", F.lit(True).alias("is_first")),
        "record_id",
        "left",
    )
    rules = {
        "member_id": F.col("is_known"),
        **claim_rules(),
        "repeats": F.col("is_first"),
    }
    enriched_members = with_area_known(members, sdoh)
    return _audit_files(
        "members",
        member_lines,
        enriched_members,
        (*LINE_ERRORS, SUPERSEDED),
        member_rules(),
    ).union(_audit_files("claims", claim_lines, enriched_claims, LINE_ERRORS, rules))


def _audit_files(
    table: str,
    lines: DataFrame,
    records: DataFrame,
    reject_reasons: tuple[str, ...],
    rules: dict[str, Column],
) -> DataFrame:
    checks = {
        reason: _aggregate_check(F.lit(True), F.col("status") != reason)
        for reason in reject_reasons
    }
    checks |= {
        name: _aggregate_check(is_accepted(), rule) for name, rule in rules.items()
    }
    check_results = records.groupBy("file_name").agg(
        *(aggregate.alias(name) for name, aggregate in checks.items())
    )
    # A file with no records has only a header check result here.
    file_results = _check_headers(lines, ",".join(TABLES[table].names)).join(
        check_results, "file_name", "left"
    )
    return file_results.unpivot(
        "file_name", ["header", *checks], "check_name", "tally"
    ).select(
        F.lit(table).alias("table_name"),
        "file_name",
        "check_name",
        *(
            F.zeroifnull(f"tally.{field}").alias(field)
            for field in ("checked", "failed")
        ),
        "tally.first_failed_id",
    )


def _aggregate_check(is_applicable: Column, rule: Column) -> Column:
    failed_id = F.when(is_applicable & ~rule.eqNullSafe(True), F.col("record_id"))
    return _check_result_struct(
        F.count_if(is_applicable), F.count(failed_id), F.min(failed_id)
    )


def _check_headers(lines: DataFrame, expected_header: str) -> DataFrame:
    first_id = F.min("record_id")
    first_header_id = F.min(
        F.when(F.col("line") == expected_header, F.col("record_id"))
    )
    failed = ~first_id.eqNullSafe(first_header_id)
    return lines.groupBy("file_name").agg(
        _check_result_struct(F.lit(1), failed, F.when(failed, first_id)).alias("header")
    )


def _check_result_struct(
    checked: Column, failed: Column, first_failed_id: Column
) -> Column:
    return F.struct(checked, failed, first_failed_id).cast(
        "struct<checked: long, failed: long, first_failed_id: long>"
    )
