"""General-purpose DataFrame utilities."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_SMALL_INPUT_BYTES_PER_CORE = 16 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from a literal, avoiding the Python workers of `createDataFrame`."""
    schema = StructType.fromDDL(schema_ddl)
    payload = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    records = F.from_json(F.lit(payload), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(records)).limit(len(rows))


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Add a pushdown barrier so downstream filters do not recompute the expensive `columns`.

    Predicate pushdown inlines a column's expression into every condition, which would parse
    the same text several times. Spark does not push filters through a generator.
    """
    packed_df = df.withColumn("_computed", F.explode(F.array(F.struct(*columns))))
    unpacked_cols = {name: F.col("_computed")[name] for name in columns}
    return packed_df.withColumns(unpacked_cols).drop("_computed")


def distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """Return the sorted distinct dates, null first. Low cardinality makes them safe to collect."""
    dates = (row[0] for row in df.select(column).distinct().collect())
    return sorted(dates, key=lambda value: value or date.min)


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    Text compresses so well that a file that takes minutes to parse may be a single split. Larger
    inputs already have enough splits and are returned unchanged. Micro-batches count as small.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_plan_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    ):
        return df.repartition(num_cores, unique_column)
    return df
