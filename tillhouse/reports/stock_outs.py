"""Reports on stock-out duration and its impact on sales.

`stock_outs` always holds distinct `product_id` and `date` rows. Sales are aggregated to the same
grain before comparison, so a product's window partition has at most one row per calendar day.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DateRange, day
from tillhouse.functions.measures import net_units, total
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup, star_join
from tillhouse.operators.running import rank_distinct_values, explode_range
from tillhouse.operators.skew import transform_by_key
from tillhouse.reports.baskets import (
    MIN_PAIR_BASKETS,
    to_basket_items,
    symmetrise_pairs,
)
from tillhouse.schema import OOS, PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.star import Transform, open_star_schema

BASE_PERIOD_DAYS = 28


def product_days(
    lines: DataFrame,
    stock_outs: DataFrame,
    transform: Transform = lambda days: days,
    raw_lines: DataFrame | None = None,
) -> DataFrame:
    """Compute `units` sold and an `is_out` flag per product and date with a sale or stock-out.

    Args:
        stock_outs: read more than once, so materialize it first if it is expensive to compute.
        transform: applied to the daily totals in the tasks that aggregate them. It must process
            each product independently.
        raw_lines: order lines before deduplication, which are cheaper to scan for skewed keys.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("product_id", "date")
        return transform(grouped.agg(net_units(), F.bool_or("is_out").alias("is_out")))

    sales = lines.filter((F.col("quantity") > 0) & F.isnotnull("order_date")).select(
        "product_id",
        F.col("order_date").alias("date"),
        "quantity",
        F.lit(False).alias("is_out"),
    )
    oos = stock_outs.select("product_id", "date", F.lit(True).alias("is_out"))
    sales_key_source = sales if raw_lines is None else raw_lines
    ids = union_all(df.select("product_id") for df in (sales_key_source, oos))
    return transform_by_key(
        union_all([sales, oos]), ["product_id"], aggregate_daily, key_source=ids
    )


def find_stock_out_periods(stock_outs: DataFrame) -> DataFrame:
    """Group each product's consecutive out-of-stock dates into periods."""
    product_window = Window.partitionBy("product_id")
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    period_id = F.unix_date("date") - F.row_number().over(
        product_window.orderBy("date")
    )
    previous_end = F.lag("end_date").over(product_window.orderBy("start_date"))
    return (
        stock_outs.withColumn("spell", period_id)
        .groupBy("product_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("spell_days"),
        )
        .drop("spell")
        .withColumn("days_since_previous", F.datediff("start_date", previous_end))
    )


def department_rates(stock_outs: DataFrame, products: DataFrame) -> DataFrame:
    """Compute every department's out-of-stock rate for each date with any stock-out."""
    catalogue = products.select(
        "product_id", "department_id", F.lit(True).alias("is_listed")
    )
    oos_counts = materialize(
        lookup(stock_outs, catalogue, "product_id")
        .groupBy("date", "department_id")
        .agg(F.count("is_listed").alias("oos_products"))
    )
    date_spine = rank_distinct_values(oos_counts, "date", "day_no")
    department_days = (
        catalogue.groupBy("department_id")
        .agg(F.count("*").alias("product_count"))
        .withColumn("day_no", explode_range(F.lit(1), date_spine.count()))
    )
    product_counts = lookup(department_days, date_spine, "day_no").drop("day_no")
    return (
        union_all([product_counts, oos_counts.filter(F.col("oos_products") > 0)])
        .groupBy("date", "department_id")
        .agg(*[total(name).alias(name) for name in ("product_count", "oos_products")])
        .withColumn("oos_rate", F.col("oos_products") / F.col("product_count"))
    )


def estimate_lost_units(days: DataFrame, watched_from: date | None) -> DataFrame:
    """Estimate lost units for each stock-out in `product_days` from recent in-stock sales.

    Args:
        watched_from: the first date covered by stock-out reporting. Stock status is unknown
            for earlier days, so they are excluded from the baseline.
    """
    is_tracked = F.col("date") >= day(watched_from)
    is_out = F.col("is_out")
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-BASE_PERIOD_DAYS, -1)
    )
    tracked_days = F.least(
        F.greatest(F.datediff("date", day(watched_from)), F.lit(0)),
        F.lit(BASE_PERIOD_DAYS),
    )
    oos_days = F.count_if(is_tracked & is_out).over(baseline_window)
    base_units = F.sum(F.when(is_tracked & ~is_out, F.col("units"))).over(
        baseline_window
    )
    shortfall = F.col("base_units") / F.col("base_days") - F.col("sold_units")
    return (
        days.withColumns(
            {
                "sold_units": F.col("units"),
                "base_days": (tracked_days - oos_days).cast("int"),
                "base_units": F.zeroifnull(base_units),
            }
        )
        .filter(is_out)
        .drop("units", "is_out")
        .withColumn(
            "lost_units",
            F.when(F.col("base_days") > 0, F.greatest(shortfall, F.lit(0.0))),
        )
    )


def related_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the frequent product pairs that share an aisle, in both directions."""
    pairs = materialize(
        Baskets.gather(to_basket_items(lines)).pairs(MIN_PAIR_BASKETS).frequent
    )
    aisles = materialize(products.select("product_id", "aisle_id"))
    joined = star_join(
        pairs, {key: aisles.toDF(key, f"{key}_aisle") for key in ("item", "other")}
    )
    return symmetrise_pairs(joined.filter(F.col("item_aisle") == F.col("other_aisle")))


def sales_calendars(lines: DataFrame, period: DateRange) -> DataFrame:
    """Compute each product's total (`all_units`) and daily (`sales`) units sold in the period."""
    return (
        lines.filter((F.col("quantity") > 0) & period.holds("order_date"))
        .groupBy("product_id", F.col("order_date").alias("date"))
        .agg(net_units())
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("all_units"),
            F.collect_list(F.struct("date", "units")).alias("sales"),
        )
    )


def outage_calendars(reports: DataFrame, period: DateRange) -> DataFrame:
    """Collect each product's distinct out-of-stock dates in the period into `dates_out`."""
    period_reports = reports.filter(period.holds("date"))
    return period_reports.groupBy("product_id").agg(
        F.collect_set("date").alias("dates_out")
    )


def measure_substitution(
    pairs: DataFrame, sales: DataFrame, oos_dates: DataFrame, period: DateRange
) -> DataFrame:
    """Compare sales of `other_id` on the stock-out days of `product_id` with all other days.

    Daily values are held in arrays bounded by the period length, so the joins keep one row
    per pair.

    Args:
        sales: the materialized result of `sales_calendars`.
        oos_dates: the materialized result of `outage_calendars`.
    """
    lookups = {
        "product_id": oos_dates,
        "other_id": sales.withColumnRenamed("product_id", "other_id"),
    }
    sales_during = F.filter(
        "sales", lambda sale: F.array_contains("dates_out", sale.date)
    )
    units_during = F.aggregate(
        sales_during, F.lit(0).cast("bigint"), lambda acc, sale: acc + sale.units
    )
    other_days = period.days() - F.col("oos_days")
    uplift = (F.col("units_during") / F.col("oos_days")) / (
        F.col("units_otherwise") / other_days
    )
    return (
        star_join(pairs, lookups)
        .filter(F.isnotnull("dates_out"))
        .withColumn("oos_days", F.size("dates_out").cast("bigint"))
        .withColumn("units_during", F.zeroifnull(units_during))
        .withColumn(
            "units_otherwise", F.zeroifnull("all_units") - F.col("units_during")
        )
        .select("product_id", "other_id", "oos_days", "units_during", "units_otherwise")
        .withColumn("uplift", F.when(F.col("units_otherwise") > 0, uplift))
    )


def oos_spells(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group the daily out-of-stock reports into periods with a start, end and duration.

    Any day without a report ends a period, including days when the service returned no data.

    Returns one row per `product_id` and `start_date`, with the inclusive `end_date`, `spell_days`,
    and `days_since_previous`, measured from the end of the previous period.
    """
    return find_stock_out_periods(
        open_star_schema(spark, source_dir, warehouse_dir).stock_outs()
    )


def oos_rate_by_department(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the share of the catalogue that was out of stock per day and department.

    Returns one row per reported `date` and `department_id` (null forms its own group), with the
    current `product_count`, that day's `oos_products` and their ratio, `oos_rate`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return department_rates(star.stock_outs(), star.dimension(PRODUCTS))


def oos_lost_units(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the units lost to each stock-out, using the previous four weeks as a baseline.

    Returns one row per `product_id` and out-of-stock `date`, with that day's `sold_units`, the
    preceding in-stock `base_days` and their `base_units`, and `lost_units`, the shortfall against
    the baseline daily average. `lost_units` is null when `base_days` is 0.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    estimate = partial(estimate_lost_units, watched_from=star.dumps.earliest_date(OOS))
    lines, reports = run_concurrently(
        spark, star.lines, lambda: materialize(star.stock_out_reports())
    )
    return product_days(lines, reports, estimate, star.lines(keep_copies=True))


def oos_substitutes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find which related products in the same aisle sell more while a product is out of stock.

    Related products are defined as in `basket_pairs`. The period spans the out-of-stock loads,
    excluding the last day, whose orders have not been loaded yet.

    Returns one row per `product_id` and `other_id`, with the product's `oos_days`, the related
    product's sales on those days (`units_during`) and on all others (`units_otherwise`), and
    `uplift`, the ratio of the two daily averages.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    period = DateRange(star.dumps.earliest_date(OOS), star.dumps.latest_date(OOS))
    sales = star.lines_per(["product_id"], lambda lines: sales_calendars(lines, period))
    pairs, materialized_sales, oos_dates = run_concurrently(
        spark,
        lambda: related_products(
            star.lines(keep_copies=True), star.dimension(PRODUCTS)
        ),
        lambda: materialize(sales),
        lambda: materialize(outage_calendars(star.stock_out_reports(), period)),
    )
    return measure_substitution(pairs, materialized_sales, oos_dates, period)
