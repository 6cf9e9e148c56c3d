"""Scratch folders for intermediate results in the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders created by `materialize` for the current stage of `run_in_stages`.
_stage_folders: ContextVar[list[str]] = ContextVar("stage_folders")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under `spark.checkpoint.dir` and this application's id."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/tillhouse/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the
    planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    _stage_folders.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def run_in_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each output, and return the final result.

    Once a stage's output is written, its intermediate results and the previous stage's output
    are deleted, so a long pipeline needs no more storage than its largest stage. A stage must
    therefore not retain DataFrames for later use. Only folders created by this call are deleted.
    """
    spark, folders = df.sparkSession, []
    token = _stage_folders.set(folders)
    try:
        for stage in stages:
            df = materialize(stage(df))
            while len(folders) > 1:
                parent, name = folders.pop(0).rsplit("/", 1)
                Folder(spark, parent).delete(name)
    finally:
        _stage_folders.reset(token)
    return df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it completes.

    Otherwise they remain until the next garbage collection, so a job with several materialized
    steps needs disk space for all of its shuffles rather than just the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
