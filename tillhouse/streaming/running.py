"""Helpers for reading sources as file streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import OOS, Table
from tillhouse.sources.dumps import file_name
from tillhouse.sources.files import Folder

BatchSink = Callable[[DataFrame, int], None]

# Cap the micro-batch size so that an interruption loses only part of the work on a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def raw_schema(table: Table) -> str:
    """Return a source's raw DDL schema: ids as bigint, other columns as string, plus load_date."""
    if table is OOS:
        return "response_id bigint, load_date date, body string"
    types = {
        name: "bigint" if name in table.id_columns else "string"
        for name in table.columns
    }
    return (
        "".join(f"{name} {data_type}, " for name, data_type in types.items())
        + "load_date date"
    )


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source as a file stream, limiting each micro-batch by size or file count."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)
    name = file_name(table)
    # A file stream requires a directory or a glob, so wrap a single file's name in a glob.
    pattern = f"{{{name}}}" if Folder(spark, source_dir).is_file(name) else name
    # By default, Spark skips files modified more than a week before the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(f"{source_dir}/{pattern}")


def start(
    stream: DataFrame, sink: BatchSink, root: str, **trigger: str | bool
) -> StreamingQuery:
    """Start a `foreachBatch` query checkpointed under `root`, passing `trigger` on to Spark."""
    writer = stream.writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{root}/progress"
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def catch_up(stream: DataFrame, sink: BatchSink, root: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop the query."""
    query = start(stream, sink, root, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
