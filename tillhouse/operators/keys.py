"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.schema import Table


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in a new `place` column.

    Spark applies the group limit in each task before the shuffle, so even a very large group
    shuffles at most `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def deduplicate_by_key(
    df: DataFrame, table: Table, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop null keys and keep the first row per key in sort order, so a dimension is safe to join.

    Rows are sorted ascending column by column, with strings compared by code point and nulls
    last, so the result does not depend on input order.

    Args:
        extra_keys: additional columns in the deduplication key, such as `load_date`.
    """
    return _keep_first_per_key(df, table, extra_keys, [])


def get_latest_per_key(df: DataFrame, table: Table) -> DataFrame:
    """Return the row with the latest `load_date` per key, breaking ties by ascending attributes."""
    return _keep_first_per_key(df, table, [], [F.desc("load_date")])


def _keep_first_per_key(
    df: DataFrame, table: Table, extra_keys: Sequence[str], leading_order: list[Column]
) -> DataFrame:
    order_by = leading_order + [F.asc_nulls_last(name) for name in table.attributes]
    non_null_df = df.filter(F.col(table.primary_key).isNotNull())
    # Prefix the rank column to avoid collisions with undeclared columns, which can have any name.
    rank = F.row_number().over(
        Window.partitionBy(table.primary_key, *extra_keys).orderBy(*order_by)
    )
    return (
        non_null_df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
    )
