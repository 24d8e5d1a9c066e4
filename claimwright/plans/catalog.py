"""Registry of jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job, exposing it as a CLI command with its keyword parameters as options."""
    JOBS[function.__name__] = function
    return function
