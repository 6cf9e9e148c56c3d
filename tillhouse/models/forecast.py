"""Daily demand forecasting per product.

Most products have sales too sparse to fit an individual time series. The forecast is therefore
top-down: total volume is estimated for each weekday, then allocated to products by their recent
share of sales.
"""

from datetime import date, timedelta
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import day, date_array
from tillhouse.functions.measures import line_count, net_units
from tillhouse.operators.skew import in_bounded_tasks
from tillhouse.schema import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 90
# Line count at which a product's mean quantity per line has the same weight as the global mean.
_QUANTITY_PRIOR_LINES = 50


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and units sold by product and date."""
    sales_lines = lines.filter((F.col("quantity") > 0) & F.isnotnull("order_date"))
    return sales_lines.groupBy("product_id", "order_date").agg(
        line_count(), net_units()
    )


def forecast_units(history: DataFrame, forecast_dates: list[date]) -> DataFrame:
    """Return `forecast_units` for each product in a `daily_sales` history on each given date."""
    return _allocate_daily_units(*_fit(history), forecast_dates)


def backtest_forecast(sales: DataFrame, end: date | None) -> DataFrame:
    """Forecast the two weeks before `end` from earlier `daily_sales` and add `actual_units`.

    Actuals are joined before products are exploded by date, so daily forecasts are never shuffled.
    """
    horizon = (
        [end - timedelta(days) for days in range(HORIZON_DAYS, 0, -1)] if end else []
    )
    sales = materialize(sales)
    is_history = F.col("order_date") < day(min(horizon, default=None))
    partition_by_product = partial(
        in_bounded_tasks, keys=["product_id"], row_count=sales.count()
    )
    units_by_date = F.map_from_entries(F.collect_list(F.struct("order_date", "units")))
    actuals = (
        partition_by_product(sales.filter(~is_history))
        .groupBy("product_id")
        .agg(units_by_date.alias("sold"))
    )
    shares, weekday_volumes = _fit(sales.filter(is_history))
    products = partition_by_product(shares).join(actuals, "product_id", "left")
    return (
        _allocate_daily_units(products, weekday_volumes, horizon)
        .withColumn(
            "actual_units", F.zeroifnull(F.try_element_at("sold", "forecast_date"))
        )
        .select("product_id", "forecast_date", "actual_units", "forecast_units")
    )


def demand_forecast(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each product's daily units over a two-week horizon and compare with actual orders.

    The horizon is the two weeks before the run date and is held out from training.

    Returns one row per `product_id` and `forecast_date`, with `actual_units` and `forecast_units`,
    for products sold before the horizon.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return backtest_forecast(
        star.lines_per(["product_id"], daily_sales), star.load_date(ORDERS)
    )


def _fit(history: DataFrame) -> tuple[DataFrame, list[float]]:
    """Compute `_product_shares` and `_weekday_volumes` from a `daily_sales` history."""
    daily_totals, observation = (
        history.groupBy("order_date").agg(F.sum("units").alias("units")),
        Observation(),
    )
    daily_totals = materialize(
        daily_totals.observe(observation, F.max("order_date").alias("date"))
    )
    age = F.datediff(day(observation.get.get("date")), "order_date")
    shares, weekday_volumes = run_concurrently(
        history.sparkSession,
        lambda: _product_shares(history.withColumn("age", age)),
        lambda: _weekday_volumes(daily_totals.withColumn("age", age)),
    )
    return shares, weekday_volumes


def _allocate_daily_units(
    shares: DataFrame, weekday_volumes: list[float], dates: list[date]
) -> DataFrame:
    """Convert each product's `share` into `forecast_units` for every `forecast_date`."""
    volumes = F.lit(
        [weekday_volumes[forecast_date.weekday()] for forecast_date in dates]
    )
    volume = F.get(volumes.cast("array<double>"), "day_no")
    return (
        shares.select(
            "*", F.posexplode(date_array(dates)).alias("day_no", "forecast_date")
        )
        .withColumn("forecast_units", F.col("share") * volume)
        .drop("share", "day_no")
    )


def _product_shares(history: DataFrame) -> DataFrame:
    """Compute each product's `share` of total units, with exponential decay by `age`."""
    weight = F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
    weighted = materialize(
        history.groupBy("product_id").agg(
            F.sum(weight * F.col("line_count")).alias("lines"),
            F.sum(weight * F.col("units")).alias("units"),
        )
    )
    totals = weighted.agg(F.sum("lines"), F.sum("units")).first()
    total_lines, total_units = (value or 1.0 for value in totals)
    # One-off bulk orders are poor predictors, so shrink quantities towards the global mean.
    quantity = (F.col("units") + _QUANTITY_PRIOR_LINES * total_units / total_lines) / (
        F.col("lines") + _QUANTITY_PRIOR_LINES
    )
    return weighted.select(
        "product_id", (F.col("lines") * quantity / total_units).alias("share")
    )


def _weekday_volumes(daily_totals: DataFrame) -> list[float]:
    """Return the weighted mean of total units per weekday, Monday first, over the full history.

    Every week with a sale is included, with exponential decay by `age`. If the history is shorter
    than a week, missing weekdays are imputed with the mean of the observed ones.
    """
    weekday = F.weekday("order_date")
    weight = F.pow(0.5, 7 * F.col("week") / HALF_LIFE_DAYS)
    weeks = daily_totals.groupBy(F.floor(F.col("age") / 7).alias("week")).agg(
        *[
            F.sum(F.when(weekday == n, F.col("units"))).alias(f"units_{n}")
            for n in range(7)
        ]
    )
    week_count, *volumes = weeks.agg(
        F.count("*"),
        *[F.sum(weight * F.col(f"units_{n}")) / F.sum(weight) for n in range(7)],
    ).first()
    fill_value = (
        fmean(units for units in volumes if units is not None)
        if week_count == 1
        else 0.0
    )
    return [fill_value if units is None else units for units in volumes]
