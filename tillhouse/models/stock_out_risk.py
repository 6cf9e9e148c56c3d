"""Predict which products will be out of stock on the next day.

Stock-outs tend to span consecutive days, and their frequency varies widely by product. A product's
state therefore combines its recent stock-out pattern with its long-run rate, and its risk is the
historical next-day stock-out rate for that state. The state space is small, so training is a
single aggregation regardless of catalogue size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import rank_distinct_values
from tillhouse.schema import OOS, PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

PATTERN_DAYS = 3
# Training uses every day, with sample weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 30
# Sample count at which a state's own rate gets the same weight as its pattern's rate.
_PRIOR_CASES = 50
# The prior for a product's long-run rate is one stock-out in this many days.
_PRIOR_DAYS = 10


def predict_risk(
    stock_outs: DataFrame, products: DataFrame, report_dates: DataFrame
) -> DataFrame:
    """Predict the `risk` for each of the distinct `products` on the day after `report_dates`.

    Args:
        stock_outs: distinct rows of `product_id` and `date`.
        report_dates: each `date` for which the service returned data. Missing dates are skipped
            rather than treated as in stock.
    """
    calendar = rank_distinct_values(report_dates, "date", "day_no")
    day_count = calendar.count()
    # The array is bounded by one stock-out per product per day. The latest day has age 0.
    oos_ages = (
        lookup(stock_outs, calendar, "date", "inner")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(day_count - F.col("day_no"))).alias("ages"))
    )
    histories = materialize(
        products.join(oos_ages, "product_id", "left").withColumn(
            "ages", F.ifnull("ages", F.array())
        )
    )

    # All cutoffs between two consecutive stock-outs share the same set of earlier stock-outs.
    pre_oos_age = F.get("ages", F.col("later_outs") - 1) + 1
    examples = histories.select(
        "ages",
        F.posexplode(F.array_append("ages", day_count)).alias("later_outs", "until"),
    ).withColumn("ago", F.explode(F.sequence(F.zeroifnull(pre_oos_age), "until")))
    weight = F.pow(0.5, F.col("ago") / HALF_LIFE_DAYS)
    oos_weight = F.when(F.col("ago") == pre_oos_age, weight).otherwise(0.0)
    window = Window.partitionBy("pattern")
    pattern_risk = (F.sum("outs").over(window) + 0.5) / (
        F.sum("cases").over(window) + 1
    )
    risk = (F.col("outs") + _PRIOR_CASES * pattern_risk) / (
        F.col("cases") + _PRIOR_CASES
    )
    model = materialize(
        examples.filter(F.col("ago") > 0)
        .groupBy(*_state_features(day_count))
        .agg(F.sum(weight).alias("cases"), F.sum(oos_weight).alias("outs"))
        .select(
            "pattern",
            "proneness",
            risk.alias("risk"),
            pattern_risk.alias("pattern_risk"),
        )
    )

    current = histories.withColumns({"ago": F.lit(0), "later_outs": F.lit(0)})
    states = current.select("product_id", *_state_features(day_count))
    state_risks = lookup(states, model.drop("pattern_risk"), ["pattern", "proneness"])
    scored = lookup(
        state_risks, model.select("pattern", "pattern_risk").distinct(), "pattern"
    )
    return scored.select(
        "product_id", F.coalesce("risk", "pattern_risk", F.lit(0.5)).alias("risk")
    )


def backtest_risk(
    reports: DataFrame, products: DataFrame, target: date | None
) -> DataFrame:
    """Predict risk on the `target` date from earlier loads only and add the `is_out` label."""
    stock_outs = materialize(
        reports.groupBy("product_id", "date").agg(F.min("load_date").alias("load_date"))
    )
    training = stock_outs.filter(
        (F.col("load_date") < day(target)) & (F.col("date") < day(target))
    )
    report_dates = training.filter(F.col("load_date") <= F.col("date"))
    catalogue = products.select("product_id").dropna().distinct()
    actual = stock_outs.filter(F.col("date") == day(target))
    return (
        predict_risk(training, catalogue, report_dates)
        .join(actual, "product_id", "left")
        .select("product_id", F.isnotnull("date").alias("is_out"), "risk")
    )


def oos_risk_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict every product's probability of being out of stock on the latest day.

    Only earlier loads are used for training, so the result is an out-of-sample evaluation.

    Returns one row per `product_id` in the catalogue with its `risk` and the `is_out` label.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    products = star.table(PRODUCTS, keep_copies=True)
    return backtest_risk(
        star.stock_out_reports(), products, star.dumps.latest_date(OOS)
    )


def _state_features(day_count: int) -> list[Column]:
    """Build a product's state, excluding the last `ago` days and their `later_outs` stock-outs."""
    lags = [
        F.get("ages", F.col("later_outs") + n) - F.col("ago")
        for n in range(PATTERN_DAYS)
    ]
    pattern = sum(
        F.when(lag < PATTERN_DAYS, F.pow(2, lag)).otherwise(0) for lag in lags
    )
    oos_days = F.size("ages") - F.col("later_outs")
    oos_rate = (oos_days + 1) / (day_count - F.col("ago") + _PRIOR_DAYS)
    return [
        pattern.cast("int").alias("pattern"),
        F.floor(2 * F.log2(oos_rate)).alias("proneness"),
    ]
