"""Jobs that ingest, validate, store and export the input tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwright.functions.members import is_chronic
from claimwright.operators import audit, extracts, ingest, roster, utilization
from claimwright.operators.areas import with_area_indices
from claimwright.operators.delivery_audit import audit_delivery
from claimwright.plans.catalog import job
from claimwright.session import run_concurrently
from claimwright.sources.schemas import CLAIMS, CORE_TABLES, MEMBER_UPDATES, MEMBERS
from claimwright.sources.tables import (
    has_table,
    read_validated_table,
    read_table,
    read_tables,
    table_path,
    write_table,
)
from claimwright.sources.text_files import csv_table_path, read_csv_table, write_csv
from claimwright.sources.versioned import VersionedTable, keep_latest_by_key
from claimwright.sources.workspace import materialize, resolve_output_folder
from claimwright.vocabulary import AREA_INDICES, OUTCOME_YEAR


def export_tables(
    spark: SparkSession, data_dir: str, csv_dir: str, **checksums: Observation
) -> None:
    """Write members, claims and sdoh as CSV, each to its own folder. Values may contain quoted line breaks.

    For each table named in ``checksums``, its ``Observation`` records the row count and checksum during the write.
    """
    paths = (csv_table_path(csv_dir, table_name) for table_name in CORE_TABLES)
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    tables = [
        (
            audit.with_checksum(df, checksums[table_name])
            if table_name in checksums
            else df
        )
        for table_name, df in zip(CORE_TABLES, tables)
    ]
    run_concurrently(
        spark, *(partial(write_csv, df, path) for df, path in zip(tables, paths))
    )


@job
def input_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three input tables as CSV for the annual job, and return the claims read back from the export.

    The round trip is lossless, except that empty strings become null. The members and sdoh exports are
    read back and verified against their source checksums.
    """
    csv_dir = resolve_output_folder(spark, out_dir)
    checksums = {table_name: Observation() for table_name in ("members", "sdoh")}
    export_tables(spark, data_dir, csv_dir, **checksums)
    exported = {
        name: read_csv_table(spark, csv_dir, name, quoted_line_breaks=True)
        for name in CORE_TABLES
    }
    for table_name, source_checksum in checksums.items():
        audit.verify_copy(table_name, source_checksum, exported[table_name])
    return exported["claims"]


def _write_accepted_and_quarantined(
    validated: DataFrame, schema: StructType, folder: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows under ``accepted``, usable as another job's ``data_dir``, and the rest under ``quarantine``."""
    accepted = validated.filter(ingest.is_accepted()).select(
        "record_id", "file_name", *schema.names
    )
    quarantined = validated.filter(~ingest.is_accepted()).select(
        "record_id", "file_name", "status", "line"
    )
    return (
        write_table(accepted, table_path(f"{folder}/accepted", table_name)),
        write_table(quarantined, table_path(f"{folder}/quarantine", table_name)),
    )


def load_claim_lines(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw claim extract into a typed ``claims`` table and a quarantine table, and return both."""
    validated = ingest.validate_claim_lines(
        read_table(spark, data_dir, "claim_csv_lines")
    )
    return _write_accepted_and_quarantined(validated, CLAIMS, folder, "claims")


def load_member_lines(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw roster extract into a typed ``members`` table and a quarantine table, and return both."""
    validated = ingest.validate_member_lines(
        read_table(spark, data_dir, "member_csv_lines")
    )
    return _write_accepted_and_quarantined(validated, MEMBERS, folder, "members")


def _union_line_statuses(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    return quarantined.drop("line").unionByName(
        accepted.withColumn("status", F.lit(ingest.OK)), allowMissingColumns=True
    )


@job
def claim_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw claim lines into a typed table, quarantine invalid lines, and return every line's status."""
    return _union_line_statuses(
        *load_claim_lines(spark, data_dir, resolve_output_folder(spark, out_dir))
    )


@job
def member_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest valid roster line per member, quarantine the rest, and return every line's status."""
    return _union_line_statuses(
        *load_member_lines(spark, data_dir, resolve_output_folder(spark, out_dir))
    )


@job
def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values, unknown codes, foreign key violations and duplicate rows in the three input tables.

    The tables may be Parquet or CSV; empty strings in CSV are treated as null. Raises ``SchemaMismatchError`` if
    the columns or types of a table, or of any of its CSV files, differ from the declared schema.
    """
    return audit.audit_inputs(
        *(
            read_validated_table(spark, data_dir, table_name)
            for table_name in CORE_TABLES
        )
    )


@job
def csv_delivery_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit each raw CSV file for bad headers, malformed lines, invalid values, foreign key violations and duplicates.

    Writes ``delivery_audit``, with each check's counts and first failing line. If the folder has no raw extracts,
    assumes it contains the three input tables with headers and falls back to the ``input_audit`` report.
    """
    if has_table(spark, data_dir, "member_csv_lines") or has_table(
        spark, data_dir, "claim_csv_lines"
    ):
        report = audit_delivery(
            *read_tables(spark, data_dir, "member_csv_lines", "claim_csv_lines", "sdoh")
        )
    else:
        report = input_audit(spark, data_dir)
    return write_table(
        report, table_path(resolve_output_folder(spark, out_dir), "delivery_audit")
    )


@job
def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct plans, sexes and service categories, flagging those declared for features and measures.

    Derived columns exist only for declared values, so use this report to detect new plans or categories.
    """
    return audit.count_code_values(*read_tables(spark, data_dir, "members", "claims"))


@job
def sdoh_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each roster row with its area's SDOH indices, or nulls if the area is unknown."""
    enriched = with_area_indices(*read_tables(spark, data_dir, "members", "sdoh"))
    return enriched.select(*MEMBERS.names, *AREA_INDICES)


@job
def claims_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write claims and late-arriving claims to one history table, partitioned by plan year."""
    history = ingest.claim_history(
        *read_tables(spark, data_dir, "claims", "late_claims")
    )
    return write_table(
        history,
        table_path(resolve_output_folder(spark, out_dir), "claim_history"),
        ["plan_year"],
    )


@job
def cohort_claims(
    spark: SparkSession,
    data_dir: str,
    cohort: Column | str | None = None,
    plan_year: int = OUTCOME_YEAR,
    category: str | None = "pharmacy",
) -> DataFrame:
    """Select a cohort's claim lines for review: by default, year-2 pharmacy lines of members with chronic conditions.

    ``cohort`` is a predicate on roster columns, such as ``"cond_diabetes = 1 AND age >= 65"``.
    """
    members, claims = read_tables(spark, data_dir, "members", "claims")
    claim_lines = utilization.filter_claims(claims, plan_year, category)
    return utilization.filter_cohort_lines(
        members, claim_lines, is_chronic() if cohort is None else cohort
    )


@job
def plan_claim_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each plan's claim lines to a self-contained partition for separate delivery, and return all lines."""
    claim_lines = extracts.lines_by_plan(
        *read_tables(spark, data_dir, "members", "claims")
    )
    return write_table(
        claim_lines,
        table_path(resolve_output_folder(spark, out_dir), "plan_extracts"),
        ["extract"],
    ).drop("extract")


@job
def roster_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of enrollments, updates and disenrollments into the stored roster.

    The first run on a folder initializes the roster from ``members``. Each run then commits only the changed
    members, atomically. The merge is idempotent: replaying the same updates writes nothing.
    """
    members, updates = read_tables(spark, data_dir, "members", "member_updates")
    roster_table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/roster",
        MEMBER_UPDATES,
        keep_latest_by_key("member_id"),
    )
    if not roster_table.next_version():
        roster_table.replace(0, roster.build_initial_state(members))
    changes = materialize(roster.effective_updates(roster_table.read(), updates))
    if not changes.isEmpty():
        roster_table.apply(roster_table.next_version(), changes)
    return roster.enrolled_members(roster_table.read())
