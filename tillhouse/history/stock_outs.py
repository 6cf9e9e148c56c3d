"""Persistent stock-out history, since the warehouse fact table holds only one day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.schema import OOS
from tillhouse.sources.stock_outs import StockOutHistory
from tillhouse.star import StarSchema


def get_stock_outs_for_date(reports: DataFrame, target_date: date | None) -> DataFrame:
    """Return the products out of stock on `target_date`, with the first load that reported each."""
    return (
        reports.filter(F.col("date") == day(target_date))
        .groupBy("product_id", "date")
        .agg(F.min("load_date").alias("first_load_date"))
        .withColumn("is_late", F.col("first_load_date") > F.col("date"))
    )


def oos_history_merge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge out-of-stock loads into the history table: any backlog first, then the latest load.

    Rows are never deleted, and late-arriving records and unknown products are retained. A load that
    arrives late or gains responses is merged on the next run. If `target_dir` is a warehouse
    directory, reports on that warehouse read the history instead of reparsing all responses.

    Returns one row per `product_id` and `date` with the `first_load_date` and `last_load_date` that
    reported it.
    """
    star = StarSchema(spark, source_dir)
    history = StockOutHistory(spark, target_dir)
    deliveries = star.dumps.deliveries(OOS)
    pending = history.pending(deliveries)
    for loads in filter(None, (pending[:-1], pending[-1:])):
        history.merge(
            star.reports_of_loads(loads), {load: deliveries[load] for load in loads}
        )
    return history.read()


def oos_for_date(
    spark: SparkSession, source_dir: str, target_date: date | None = None
) -> DataFrame:
    """List the products that were out of stock on a given date, including late-arriving reports.

    The date defaults to a week before the latest load. Any load may report on it, so all are read.

    Returns one row per `product_id` with the `date`, the `first_load_date` that reported it, and
    `is_late`, which is true if that load came after the date.
    """
    star = StarSchema(spark, source_dir)
    if target_date is None and (latest_date := star.dumps.latest_date(OOS)):
        target_date = latest_date - timedelta(days=7)
    return get_stock_outs_for_date(star.stock_out_reports(), target_date)
