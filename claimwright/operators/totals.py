"""Default rows for report groups that must appear even when they have no data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.sources.tables import create_small_dataframe


def with_default_rows(
    report: DataFrame, keys: Sequence[str], default_rows: Iterable[Sequence]
) -> DataFrame:
    """Add the ``default_rows`` whose keys are missing from the report. The report is computed only once."""
    defaults = create_small_dataframe(
        report.sparkSession, default_rows, report.schema.toNullable()
    )
    combined = report.withColumn("_counted", F.lit(True)).union(
        defaults.withColumn("_counted", F.lit(False))
    )
    return (
        combined.groupBy(*keys)
        .agg(F.max_by(F.struct(*report.columns), "_counted").alias("row"))
        .select("row.*")
    )
