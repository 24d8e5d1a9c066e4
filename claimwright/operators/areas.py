"""Area-level social determinants of health (SDOH) indices."""

from pyspark.sql import DataFrame

from claimwright.operators.joins import lookup_join


def with_area_indices(df: DataFrame, sdoh: DataFrame) -> DataFrame:
    """Left join the area indices on ``zip3``. They are null for a missing or unmatched area."""
    return lookup_join(df, sdoh, ["zip3"], "left")
