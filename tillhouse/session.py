"""Spark session configuration and helpers for inspecting a session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results; the jobs also run in an externally created session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_TUNING = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Dumps are highly compressed, so even Spark's default minimum partition is large for one core.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
# In a table with many dumps, most splits have no rows of the requested dump and finish at once.
_MIN_SPLITS_PER_CORE = 3


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Default tuning never overrides `settings` or the cluster config."""
    builder = SparkSession.builder.appName("tillhouse")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    min_splits = _MIN_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    tuning = {**_DEFAULT_TUNING, "spark.sql.files.minPartitionNum": str(min_splits)}
    for name, value in tuning.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
