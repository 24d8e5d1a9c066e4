"""Spark session setup for the CLI, and helpers that work with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression costs more than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model fits and streams repeat the same plans; one class loader and a larger cache let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SHARES_SESSION = ContextVar("shares_session", default=False)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("claimwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which operators use to size salt ranges and sketches."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of a block, skipping keys already set on the session.

    This is a no-op inside a ``run_concurrently`` step, where changing the shared config would race with query planning
    in other steps. All steps use the settings in effect when ``run_concurrently`` was called.
    """
    keys_to_set = (
        []
        if _SHARES_SESSION.get()
        else [key for key in settings if spark.conf.get(key, None) is None]
    )
    for key in keys_to_set:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results. Overlapping short Spark jobs reduces idle time."""
    with ThreadPoolExecutor(
        len(steps), initializer=_SHARES_SESSION.set, initargs=[True]
    ) as pool:
        # Each thread inherits the caller's job group and tags, so cancelling the caller cancels every step.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
