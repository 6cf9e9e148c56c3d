"""Helpers for applying Python functions to texts on Spark executors, in size-bounded chunks.

Texts are passed as UTF-8 bytes, with nulls replaced by empty bytes. A chunk is about 256 KiB, or a
single longer text, so memory use scales with the longest text rather than the partition size.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    key_columns,
    text_or_empty,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import scratch_folder

_CHUNK_BYTES = 1 << 18

_ship_library_lock = Lock()
_shipped_app_ids: set[str] = set()


def map_texts(
    spark: SparkSession,
    func: Callable[..., Sequence],
    return_type: str,
    *extra_columns: Column | str,
) -> Column:
    """Build a column from `func(texts, *extra_columns)`, which must return one value per text."""
    ship_library(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def text_udf(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*chunk), arrow_type) for _, chunk in _iter_chunks(*columns)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return text_udf(text_or_empty().cast("binary"), *extra_columns)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[..., Sequence[Sequence]],
    schema_ddl: str,
    *extra_columns: Column | str,
) -> DataFrame:
    """Map each text to zero or more rows with its `DOCUMENT_KEY` and the `schema_ddl` columns.

    `func(texts, *extra_columns)` must return each output row's index into `texts`, followed by the
    output columns.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(f"{DOCUMENT_KEY_SCHEMA}, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in _iter_chunks(*batch.columns[len(DOCUMENT_KEY) :]):
                text_indices, *values = func(*chunk)
                if len(text_indices):
                    keys = [
                        batch[name].take(start + np.asarray(text_indices))
                        for name in DOCUMENT_KEY
                    ]
                    yield pa.record_batch([*keys, *values], schema=arrow_schema)

    keyed = docs.select(
        *key_columns(), text_or_empty().cast("binary").alias("text"), *extra_columns
    )
    return keyed.mapInArrow(flat_map_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields column sequences instead of record batches."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including executors added later."""
    context = spark.sparkContext
    with _ship_library_lock:
        if context.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parents[1]
        # If the library was imported from an archive, it was already submitted with the job.
        if package.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for source in sorted(package.rglob("*.py")):
                    archive.write(source, source.relative_to(package.parent))
            folder = scratch_folder(spark, "library")
            Folder(spark, folder).write_bytes(
                "tillhouse-tasks.zip", zip_buffer.getvalue()
            )
            context.addPyFile(f"{folder}/tillhouse-tasks.zip")
        _shipped_app_ids.add(context.applicationId)


def _iter_chunks(
    texts: pa.Array, *extra_columns: pa.Array
) -> Iterator[tuple[int, tuple]]:
    """Yield each chunk's start index, with its list of texts and slices of the extra columns."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(cumulative_bytes // _CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*chunk_starts.tolist(), len(texts)]):
        yield start, (
            texts[start:end].to_pylist(),
            *[column[start:end] for column in extra_columns],
        )
