"""Assign claim lines to extracts by member plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.joins import lookup_join

READABLE_NAME_LENGTH = 40
DIGEST_LENGTH = 20


def extract_folder_name(plan_type: Column) -> Column:
    """Build a plan's folder name from a readable slug and a hash of the exact plan name.

    The raw name is unsafe as a partition value: Spark writes empty and null values to the same folder, and some file
    systems are case-insensitive, reject accented characters or limit name length.
    """
    slug = F.left(
        F.lower(F.regexp_replace(plan_type, "[^A-Za-z0-9]+", "-")),
        F.lit(READABLE_NAME_LENGTH),
    )
    digest = F.left(F.sha2(plan_type, 256), F.lit(DIGEST_LENGTH))
    return F.coalesce(F.concat(slug, F.lit("-"), digest), F.lit("no-plan"))


def lines_by_plan(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claim lines of known members, adding the member's ``plan_type`` and ``extract`` folder name."""
    roster = members.select(
        "member_id",
        "plan_type",
        extract_folder_name(F.col("plan_type")).alias("extract"),
    )
    return lookup_join(claims, roster, ["member_id"]).select(
        "extract", "plan_type", *claims.columns
    )
