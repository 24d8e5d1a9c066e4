"""Parquet table I/O. A data folder stores each input table as ``<name>.parquet``, either a file or a folder of files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright.sources.filesystem import exists, is_file
from claimwright.sources.schemas import TABLES, validate_schema
from claimwright.sources.text_files import (
    validate_csv_table,
    csv_table_path,
    read_csv_table,
)

# Process a large backlog in micro-batches of this size, so an interruption loses little work.
MAX_BYTES_PER_BATCH = 64 * 1024**3


class MultilineFolder(str):
    """The path of a data folder whose CSV values may contain quoted line breaks. Any job accepts it as ``data_dir``.

    Splitting a very large multiline file requires materializing its lines. A plain path avoids that cost.
    """


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def is_csv_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return not exists(spark, table_path(data_dir, table)) and exists(
        spark, csv_table_path(data_dir, table)
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return exists(spark, table_path(data_dir, table)) or exists(
        spark, csv_table_path(data_dir, table)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, falling back to ``<table>.csv`` if the Parquet path is missing."""
    if is_csv_table(spark, data_dir, table):
        return read_csv_table(
            spark, data_dir, table, isinstance(data_dir, MultilineFolder)
        )
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read scores by member and model from ``data_dir``, or from ``path``, where the ``model`` column is optional."""
    if path is None:
        return read_table(spark, data_dir, "external_scores")
    scores = spark.read.parquet(path)
    model_expr = "model" if "model" in scores.columns else "'scores' AS model"
    return scores.selectExpr("member_id", model_expr, "double(score) AS score")


def read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table after validating its Parquet or CSV files against the declared schema."""
    if is_csv_table(spark, data_dir, table):
        validate_csv_table(
            spark, data_dir, table, isinstance(data_dir, MultilineFolder)
        )
        return read_table(spark, data_dir, table)
    df = spark.read.parquet(table_path(data_dir, table))
    validate_schema(table, df.schema)
    return df.select(*TABLES[table].names)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    path = table_path(data_dir, table)
    if is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        path = f"{data_dir}/{{{table}}}.parquet"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.schema(TABLES[table]).options(**rate_limit).parquet(path)


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path``, including all its partitions, and read it back."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. Reading it starts no Python worker."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
