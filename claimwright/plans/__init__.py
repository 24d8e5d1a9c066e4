"""Runnable jobs.

Each job takes a Spark session and a directory of Parquet tables, and returns a DataFrame. Jobs that write output
also take ``out_dir``: rerunning with the same directory overwrites the outputs or resumes the stream.
If ``out_dir`` is omitted, output goes to a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, the matching ``_sql`` module provides a DuckDB reference query, and the
tests compare the two results.
"""

from claimwright.plans import (
    annual,
    campaign,
    estimates,
    evaluation,
    expectations,
    features,
    inputs,
    onboarding,
    quality,
    scoring,
    splines,
    streams,
    targeting,
    training,
)
from claimwright.plans.catalog import JOBS

__all__ = [
    "JOBS",
    "annual",
    "campaign",
    "estimates",
    "evaluation",
    "expectations",
    "features",
    "inputs",
    "onboarding",
    "quality",
    "scoring",
    "splines",
    "streams",
    "targeting",
    "training",
]
