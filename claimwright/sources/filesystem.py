"""Read-only path utilities backed by the Hadoop FileSystem that Spark uses."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def finished_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_path(spark, f"{folder}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or ()
    ]


def list_subfolders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths of the subfolders whose names match a glob pattern."""
    file_system, glob_path = _resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        f"{folder}/{status.getPath().getName()}"
        for status in file_system.globStatus(glob_path) or ()
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_largest_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the largest file Spark would read at a path or glob, without opening any file."""
    return (
        spark.read.format("binaryFile").load(path).groupBy().max("length").first()[0]
        or 0
    )
