"""Anomaly detection for daily store volumes: missing orders, or duplicates under new ids."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import explode_range
from tillhouse.schema import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

# Anomaly threshold in standard deviations, reached by chance about once in 16,000 store-days.
DEVIATION_THRESHOLD = 4.0
# Maximum gap from a store's opening day to its next sale. Isolated earlier dates count as typos.
OPENING_GAP_DAYS = 7


def check_store_volumes(lines: DataFrame, load_date: date | None = None) -> DataFrame:
    """Compare each store's daily order count with its expected share among open stores.

    Using other stores as the baseline, rather than the store's own history, accounts for
    weekends, holidays and growth without having to model them.

    Args:
        load_date: exclude orders dated on or after this date.
    """
    valid_lines = lines.dropna(subset=["order_id", "store_id", "order_date"])
    daily_counts = materialize(
        _filter_since_opening(
            (
                valid_lines.filter(F.col("order_date") < day(load_date))
                if load_date
                else valid_lines
            )
            .groupBy("store_id", "order_date")
            .agg(F.count_distinct("order_id").alias("order_count"))
        )
    )
    calendar = materialize(_trading_days(daily_counts))
    openings = daily_counts.filter(F.col("order_date") == F.col("opened_on"))
    store_size = F.col("store_orders") / F.col("rival_orders") * F.col("chain_size")
    open_days = lookup(openings, calendar, "order_date").select(
        "store_id",
        store_size.alias("size"),
        explode_range(F.col("day_no"), calendar.count()).alias("day_no"),
    )
    deviation = _anscombe_transform("order_count") - _anscombe_transform(
        "expected_orders"
    )
    status = (
        F.when(F.col("deviation") <= -DEVIATION_THRESHOLD, "low")
        .when(F.col("deviation") >= DEVIATION_THRESHOLD, "high")
        .otherwise("ok")
    )
    return (
        lookup(open_days, calendar, "day_no")
        .join(daily_counts, ["store_id", "order_date"], "left")
        .select(
            "store_id",
            "order_date",
            F.zeroifnull("order_count").alias("order_count"),
            (F.col("size") / F.col("chain_size") * F.col("day_orders")).alias(
                "expected_orders"
            ),
        )
        .withColumn("deviation", deviation)
        .withColumn("status", status)
    )


def store_volume_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag the days on which a store's order count is far below or above the expected count.

    A missing or duplicated point-of-sale upload violates no key and barely changes the size of
    a dump, so no other check detects it.

    Returns one row per `store_id` and `order_date` with `order_count`, `expected_orders`, their
    `deviation` in standard deviations, and a `status` of `low`, `high` or `ok`. This covers each
    day with a sale in any store, from the store's opening up to the run date, even if the store
    itself had no orders. A closed store is indistinguishable from one that stopped uploading.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return check_store_volumes(star.lines(keep_copies=True), star.load_date(ORDERS))


def _filter_since_opening(daily_counts: DataFrame) -> DataFrame:
    """Keep each store's rows (one per day) since `opened_on`; add their total as `store_orders`."""
    store_window = Window.partitionBy("store_id")
    order_date = F.col("order_date")
    gap = F.datediff(
        F.lead(order_date).over(store_window.orderBy(order_date)), order_date
    )
    opened_on = F.min(F.when(F.zeroifnull(gap) <= OPENING_GAP_DAYS, order_date)).over(
        store_window
    )
    return (
        daily_counts.withColumn("opened_on", opened_on)
        .filter(order_date >= F.col("opened_on"))
        .withColumn("store_orders", F.sum("order_count").over(store_window))
    )


def _trading_days(daily_counts: DataFrame) -> DataFrame:
    """Build a calendar of days with sales, which is small enough for an unpartitioned window.

    A new store is sized relative to `rival_orders`: the orders from its opening day onwards across
    all stores open by that day. `chain_size`, the combined size of all open stores, starts at 1
    and grows as more open.
    """
    opening_orders = F.when(
        F.col("order_date") == F.col("opened_on"), F.col("store_orders")
    )
    days = daily_counts.groupBy("order_date").agg(
        F.sum("order_count").alias("day_orders"),
        F.zeroifnull(F.sum(opening_orders)).alias("new_orders"),
    )
    window = Window.orderBy("order_date")
    new_orders = F.col("new_orders")
    baseline = F.sum(new_orders - F.col("day_orders")).over(window) + F.col(
        "day_orders"
    )
    # If the existing stores have no further orders, assume one to avoid division by zero.
    growth = F.col("rival_orders") / F.greatest(
        F.col("rival_orders") - new_orders, F.lit(1)
    )
    chain_size = F.product(F.when(F.col("day_no") > 1, growth).otherwise(1.0)).over(
        window
    )
    calendar = days.withColumns(
        {"day_no": F.row_number().over(window), "rival_orders": baseline}
    )
    return calendar.withColumn("chain_size", chain_size)


def _anscombe_transform(count_column: str) -> Column:
    """Transform a Poisson count so its standard deviation is about 1, regardless of its mean."""
    return 2 * F.sqrt(F.col(count_column) + 3 / 8)
