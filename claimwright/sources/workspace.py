"""Where intermediate results go: the shared folder named by ``spark.checkpoint.dir``.

Everything written there can be read by every executor, so losing one never loses a result.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimwright.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MATERIALIZE_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A join that AQE converts to a broadcast after its shuffle leaves a hot key in one task; a planned broadcast does not.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    # Shuffle files are never reused once the table is written, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="claimwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so plans that read it more than once do not recompute it."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that downstream plans get column pruning and size statistics."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    with temporary_settings(spark, MATERIALIZE_SETTINGS):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/claimwright-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path in the shared folder."""
    return out_dir or new_scratch_path(spark)
