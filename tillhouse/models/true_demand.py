"""Estimate unconstrained demand, correcting sales for stock-outs and substitution.

Sales understate demand for out-of-stock products and overstate it for their substitutes. On a day
when product p is in stock, its sales are modelled as

    traffic(day) * (demand(p) + substitution_rate * displaced(p, day))

where traffic is the day's total sales relative to the daily average, and displaced is p's share
of the baseline sales of related out-of-stock products. The substitution rate is shared by all
products and is fitted by within-product weighted least squares, so it reflects only each
product's day-to-day variation. Demand is then derived per product.

Sales are sparse. Zero-sales days are accounted for through aggregate totals, which avoids a dense
product-by-day table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import day, is_in_dates
from tillhouse.functions.measures import total
from tillhouse.operators.frames import distinct_dates, create_literal_df, union_all
from tillhouse.operators.joins import lookup
from tillhouse.reports.stock_outs import product_days, related_products
from tillhouse.schema import ORDERS, PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

# A substitute must co-occur with a product at least once per this many units of that product.
# Otherwise, anything that co-occurs with a best seller by chance would count as its substitute.
UNITS_PER_SHARED_BASKET = 100


def estimate_demand(
    daily_sales: DataFrame, related: DataFrame, dates: list[date]
) -> DataFrame:
    """Estimate demand for each product that was sold or out of stock on any of `dates`.

    Args:
        daily_sales: the result of `product_days`. It is read repeatedly, so materialize it first.
        related: rows of `product_id`, a candidate substitute `other_id`, and the co-occurrence
            count `together`, used to allocate the product's displaced demand proportionally.
        dates: the dates with both sales and stock-out data.

    Returns:
        One row per product with `days_in_stock` and `days_out`; `observed_daily_units`;
        `true_daily_demand` at average traffic, null if the product was never in stock;
        `lost_units`, the unmet demand during stock-outs; and `substitute_units`, the units sold
        as a substitute for other products.
    """
    daily_sales = daily_sales.filter(is_in_dates("date", dates))
    units_by_date = dict(daily_sales.groupBy("date").agg(F.sum("units")).collect())
    traffic = create_literal_df(
        daily_sales.sparkSession,
        list(units_by_date.items()),
        "date date, traffic bigint",
    )
    # Traffic is an integer, so in-stock traffic is exactly zero for a product never in stock.
    total_traffic = sum(units_by_date.values())
    day_count = max(len(dates), 1)

    def with_traffic(df: DataFrame) -> DataFrame:
        return lookup(df, traffic, "date", most_rows=day_count)

    products = materialize(_sum_sales(with_traffic(daily_sales), total_traffic))
    exposure = _aggregate_exposure(
        with_traffic(_substitute_exposure_days(daily_sales, products, related))
    )
    product_stats = materialize(
        products.drop("dates_out").join(exposure, "product_id", "left")
    )

    substitute_units = F.least(
        _fit_substitution_rate(product_stats) * F.zeroifnull("offered"), "units_in"
    )
    demand_share = F.try_divide(F.col("units_in") - substitute_units, "traffic_in")
    lost_units = F.greatest(
        demand_share * F.col("traffic_out") - F.col("units_out"), F.lit(0.0)
    )
    return product_stats.select(
        "product_id",
        (len(dates) - F.col("days_out")).alias("days_in_stock"),
        "days_out",
        ((F.col("units_in") + F.col("units_out")) / day_count).alias(
            "observed_daily_units"
        ),
        (demand_share * total_traffic / day_count).alias("true_daily_demand"),
        F.when(demand_share.isNotNull(), lost_units).alias("lost_units"),
        substitute_units.alias("substitute_units"),
    )


def oos_true_demand(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each product's daily demand, corrected for stock-outs and substitution.

    Replenishing from past sales understocks products that ran out and overstocks their substitutes.
    Only dates with both orders and stock-out reports are used.

    Returns one row per `product_id`, with the columns described in `estimate_demand`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    lines, reports = run_concurrently(
        spark, star.lines, lambda: materialize(star.stock_out_reports())
    )
    raw_lines = star.lines(keep_copies=True)
    is_on_time = F.col("date") == F.col("load_date")
    has_orders = F.col("date") < day(star.load_date(ORDERS))
    daily_sales, related, dates = run_concurrently(
        spark,
        lambda: materialize(product_days(lines, reports, raw_lines=raw_lines)),
        lambda: related_products(raw_lines, star.dimension(PRODUCTS)),
        lambda: distinct_dates(reports.filter(is_on_time & has_orders), "date"),
    )
    return estimate_demand(daily_sales, related, dates)


def _sum_sales(daily_sales: DataFrame, total_traffic: int) -> DataFrame:
    """Sum units and traffic per product by stock status, and add its baseline share (`usual`)."""
    is_out = F.col("is_out")
    return (
        daily_sales.groupBy("product_id")
        .agg(
            total(F.when(~is_out, F.col("units"))).alias("units_in"),
            total(F.when(is_out, F.col("units"))).alias("units_out"),
            total(F.when(is_out, F.col("traffic"))).alias("traffic_out"),
            F.count_if(is_out).alias("days_out"),
            F.collect_list(F.when(is_out, F.col("date"))).alias("dates_out"),
        )
        .withColumn("traffic_in", total_traffic - F.col("traffic_out"))
        .withColumn("usual", F.try_divide("units_in", "traffic_in"))
    )


def _substitute_exposure_days(
    daily_sales: DataFrame, products: DataFrame, related: DataFrame
) -> DataFrame:
    """Return in-stock product-days exposed to demand `displaced` from out-of-stock products."""
    substitutes = materialize(
        lookup(related, products, "product_id", "inner")
        .filter(F.col("together") * UNITS_PER_SHARED_BASKET >= F.col("units_in"))
        .select(*related.columns, "usual", "dates_out")
    )
    total_weights = substitutes.groupBy("product_id").agg(
        F.sum("together").alias("ties")
    )
    displaced_demand = lookup(substitutes, total_weights, "product_id", "inner").select(
        F.col("other_id").alias("product_id"),
        F.explode("dates_out").alias("date"),
        (F.col("usual") * F.col("together") / F.col("ties")).alias("displaced"),
    )
    return (
        union_all([daily_sales, displaced_demand])
        .groupBy("product_id", "date")
        .agg(
            total("units").alias("units"),
            F.count_if("is_out").alias("times_out"),
            F.sum("displaced").alias("displaced"),
        )
        .filter(F.isnotnull("displaced") & (F.col("times_out") == 0))
    )


def _aggregate_exposure(daily_exposure: DataFrame) -> DataFrame:
    displaced = F.col("displaced")
    traffic = F.col("traffic")
    return daily_exposure.groupBy("product_id").agg(
        F.sum(traffic * displaced).alias("offered"),
        F.sum(traffic * displaced * displaced).alias("offered_squares"),
        F.sum(F.col("units") * displaced).alias("offered_by_units"),
    )


def _fit_substitution_rate(product_stats: DataFrame) -> float:
    """Estimate the share of displaced demand captured by substitutes, clipped to [0, 1].

    Variance grows with sales volume, so each product is weighted by its inverse baseline sales.
    """
    mean_exposure = F.try_divide("offered", "traffic_in")
    covariance, variance = product_stats.agg(
        total(
            F.try_divide(
                F.col("offered_by_units") - mean_exposure * F.col("units_in"), "usual"
            )
        ),
        total(
            F.try_divide(
                F.col("offered_squares") - mean_exposure * F.col("offered"), "usual"
            )
        ),
    ).first()
    return min(max(covariance / variance, 0.0), 1.0) if variance > 1e-9 else 0.0
