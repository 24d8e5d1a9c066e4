"""Helpers for running Python functions on Arrow batches of documents and attaching the results to their rows."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since tasks expand text to several times its size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def text_bytes() -> Column:
    """Return ``sanitized_text`` as UTF-8 bytes, which Python splits, strips and lowercases using ASCII rules only."""
    return sanitized_text().cast("binary")


def unique_column_name() -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create a vectorized UDF from a function that maps Arrow arrays to one array of the same length."""

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when filtering on its result.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with the Python values of each row in an Arrow batch."""

    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), return_type
        )

    return make_batch_udf(map_rows, return_type)


def make_group_function(
    func: Callable[..., pa.Table], *bound_args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading arguments of ``func`` in a wrapper with the type hints that ``applyInArrow`` requires."""

    def apply(group: pa.Table) -> pa.Table:
        return func(*bound_args, group)

    return apply


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name()
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def rewrite_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the operator's output and recompute ``n_chars`` if present. Other columns are unchanged."""
    rewritten = operator(docs.select("doc_id", "text", F.struct("*").alias("given")))
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return rewritten.select(row.alias("row")).select("row.*")


def row_key() -> Column:
    """Build a key that identifies documents despite null or duplicate IDs. Rows with equal keys get equal results."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def hash_sample(df: DataFrame, key: str, n_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` input rows deterministically, prefiltering to limit the shuffle."""
    bucket = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    return df.where(bucket < 2 * max_rows).orderBy(bucket, key).limit(max_rows)
