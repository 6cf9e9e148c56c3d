"""Change detection between consecutive full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day, map_date


def compare_with_previous(df: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """For each date after the first, return the distinct rows of that snapshot and the prior one.

    The added `in_old` and `in_new` columns flag which snapshots contain the row, using null-safe
    comparison. Each row is emitted for its own load date and the next, so a single aggregation
    deduplicates and compares all snapshots without a join.
    """
    snapshot_date = F.nullif("load_date", day(min(load_dates, default=None)))
    next_date = map_date("load_date", dict(zip(load_dates, load_dates[1:])))
    value_cols = [name for name in df.columns if name != "load_date"]
    return (
        df.select(
            *value_cols,
            F.posexplode(F.array(next_date, snapshot_date)).alias("side", "load_date")
        )
        .filter(F.isnotnull("load_date"))
        .groupBy(*value_cols, "load_date")
        .agg((F.min("side") == 0).alias("in_old"), (F.max("side") == 1).alias("in_new"))
    )
