"""Shared order line aggregations that keep metrics consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def line_count() -> Column:
    """Count order lines, including duplicates."""
    return F.count("*").alias("line_count")


def net_units() -> Column:
    """Compute units sold minus units returned, treating null quantities as 0."""
    return total("quantity").alias("units")
