"""Data quality checks on the three input tables. A null or NaN fails every value rule."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimwright.operators.areas import with_area_indices
from claimwright.operators.grouping import counted_with_lookup
from claimwright.vocabulary import (
    AREA_INDICES,
    CONDITION_FLAGS,
    DAYS_PER_YEAR,
    MONTHS_PER_YEAR,
    PLAN_TYPES,
    PLAN_YEARS,
    SERVICE_CATEGORIES,
    SEXES,
)

MAX_AGE = 120


def _violation_count(rule: Column, row_count: Column) -> Column:
    return F.when(rule, 0).otherwise(row_count)


def _summarize_checks(
    table: str, df: DataFrame, row_count: Column, failures: dict[str, Column]
) -> DataFrame:
    """Return one row per check with its checked and failed counts.

    Each row of ``df`` represents ``row_count`` source rows, and ``failures`` gives how many of them fail each check.
    """
    checks = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum(row_count)).alias("checked"),
            F.zeroifnull(F.sum(failed_count)).alias("failed"),
        )
        for name, failed_count in failures.items()
    )
    return df.agg(F.array(*checks).alias("checks")).select(
        F.lit(table).alias("table_name"), F.inline("checks")
    )


def with_area_known(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Add ``is_known``, which is true if the member's ``zip3`` is in ``sdoh`` and null otherwise."""
    return with_area_indices(
        members, sdoh.select("zip3", F.lit(True).alias("is_known"))
    )


def member_rules() -> dict[str, Column]:
    """Return the validation rules for the output of ``with_area_known``, keyed by check name."""
    return {
        "age": F.col("age").between(0, MAX_AGE),
        "sex": F.col("sex").isin(*SEXES),
        "plan_type": F.col("plan_type").isin(*PLAN_TYPES),
        "zip3": F.col("is_known"),
        "months_enrolled_y1": F.col("months_enrolled_y1").between(1, MONTHS_PER_YEAR),
        "flags": reduce(and_, (F.col(flag).isin(0, 1) for flag in CONDITION_FLAGS)),
    }


def claim_rules() -> dict[str, Column]:
    """Return the validation rules for claim line values, keyed by check name."""
    return {
        "plan_year": F.col("plan_year").isin(*PLAN_YEARS),
        "service_category": F.col("service_category").isin(*SERVICE_CATEGORIES),
        "paid_amount": F.col("paid_amount") >= 0,
        "service_day": F.col("service_day").between(1, DAYS_PER_YEAR),
    }


def audit_members(members: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Validate each member row's values and check that its area exists in ``sdoh``."""
    row_count = F.lit(1)
    failures = {
        name: _violation_count(rule, row_count) for name, rule in member_rules().items()
    }
    return _summarize_checks(
        "members", with_area_known(members, sdoh), row_count, failures
    )


def _encode_categories(claims: DataFrame) -> DataFrame:
    """Encode known categories as a 1-based ``category_no`` to reduce shuffle size. Unknown ones stay as strings."""
    category = F.col("service_category")
    category_no = F.array_position(F.lit(list(SERVICE_CATEGORIES)), category)
    return claims.withColumns(
        {
            "category_no": category_no,
            "service_category": F.when(category_no == 0, category),
        }
    )


def _decode_categories(claims: DataFrame) -> DataFrame:
    decoded = F.get(
        F.lit(list(SERVICE_CATEGORIES)), F.col("category_no").cast("int") - 1
    )
    return claims.withColumn(
        "service_category", F.coalesce("service_category", decoded)
    ).drop("category_no")


def audit_claims(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Validate each claim line's values and member reference, and count duplicates. Claims are shuffled once."""
    member_lookup = members.select("member_id", F.lit(True).alias("is_known"))
    counts_df = _decode_categories(
        counted_with_lookup(_encode_categories(claims), member_lookup, "member_id")
    )
    row_count = F.col("count")
    rules = {"member_id": F.col("is_known"), **claim_rules()}
    failures = {
        **{name: _violation_count(rule, row_count) for name, rule in rules.items()},
        "repeats": row_count - 1,
    }
    return _summarize_checks("claims", counts_df, row_count, failures)


def audit_areas(sdoh: DataFrame) -> DataFrame:
    """Check that every area has all four indices, each between 0 and 1."""
    in_range = reduce(and_, (F.col(index).between(0, 1) for index in AREA_INDICES))
    return _summarize_checks(
        "sdoh", sdoh, F.lit(1), {"indices": _violation_count(in_range, F.lit(1))}
    )


def audit_inputs(members: DataFrame, claims: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Return the checked and failed row counts for every table and check, including checks with no failures."""
    return (
        audit_members(members, sdoh)
        .unionByName(audit_claims(claims, members))
        .unionByName(audit_areas(sdoh))
    )


def count_code_values(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Count rows per value of each categorical column and flag whether the value is in the declared vocabulary."""
    categorical_cols = {
        "plan_type": (members, PLAN_TYPES),
        "sex": (members, SEXES),
        "service_category": (claims, SERVICE_CATEGORIES),
    }
    counts = (
        df.groupBy(F.lit(column).alias("column_name"), F.col(column).alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "is_declared", F.col("value").isin(*allowed_values).eqNullSafe(True)
        )
        for column, (df, allowed_values) in categorical_cols.items()
    )
    return reduce(DataFrame.unionByName, counts).orderBy("column_name", "value")


def _checksum_aggregates(df: DataFrame) -> tuple[Column, Column]:
    values = (
        F.when(F.col(name) != "", F.col(name)) if dtype == "string" else name
        for name, dtype in df.dtypes
    )
    return F.count("*").alias("n_rows"), F.sum(F.hash(*values).cast("bigint")).alias(
        "checksum"
    )


def with_checksum(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that records the row count and checksum on write, for use by ``verify_copy``."""
    return df.observe(observation, *_checksum_aggregates(df))


def verify_copy(
    table: str, original: DataFrame | Observation, copy_df: DataFrame
) -> None:
    """Raise ``ValueError`` if the copy's row count or checksum differs from the original. Empty strings count as null.

    If the original was written using ``with_checksum``, pass its observation to avoid reading it again.
    """
    if isinstance(original, Observation):
        expected = original.get
        aggregates = _checksum_aggregates(copy_df)
    else:
        aggregates = _checksum_aggregates(original)
        expected = original.agg(*aggregates).first().asDict()
    if copy_df.agg(*aggregates).first().asDict() != expected:
        raise ValueError(f"the copy of {table} differs from the original")
