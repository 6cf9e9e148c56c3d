"""Global running totals that avoid moving the whole table to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column for each named integer expression in `amounts`.

    Rows are range-partitioned by `order_by`, which must not have ties. Each partition is summed
    independently and then offset by the total of the preceding partitions. Only those totals,
    one row per shuffle partition, are collected to the driver.
    """
    # Materialize to fix the range boundaries, which Spark would otherwise resample.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("range").agg(
        *[total(amount).alias(name) for name, amount in amounts.items()]
    )
    partition_totals = {row["range"]: row for row in totals_df.collect()}
    preceding_ids = range(max(partition_totals, default=0))

    def get_offset(name: str) -> Column:
        sums = (
            partition_totals[i][name] if i in partition_totals else 0
            for i in preceding_ids
        )
        offsets = ", ".join(f"{value}L" for value in accumulate(sums, initial=0))
        return F.get(F.expr(f"array({offsets})"), "range")

    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(amount).over(window) + get_offset(name)
        for name, amount in amounts.items()
    }
    return partitioned_df.withColumns(running_totals).drop("range")


def rank_distinct_values(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Materialize a column's distinct values with their 1-based rank in ascending order."""
    distinct_df = df.select(column).distinct()
    return materialize(
        with_running_totals(distinct_df, [column], {rank_column: F.lit(1)})
    )


def explode_range(start: Column, end: int) -> Column:
    """Generate one row per integer from `start` to `end` inclusive, or none if `start > end`."""
    return F.explode(F.when(start <= end, F.sequence(start.cast("bigint"), F.lit(end))))
