"""Measure read I/O using file system statistics rather than wall-clock time."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes read from local files during `action`. Requires a local-mode session."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    action()
    return statistics.getLong("bytesRead") - bytes_before
