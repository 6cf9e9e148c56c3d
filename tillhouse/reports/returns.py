"""Reports on product returns, recorded in the order fact as lines with a negative quantity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.star import open_star_schema


def match_returns(lines: DataFrame) -> DataFrame:
    """Match daily returns per client and product against purchases on or before that day.

    Lines are pre-aggregated by day, so a window partition has at most one row per calendar day,
    even for a skewed key such as a shared account and a best seller.
    """
    quantity = F.col("quantity")
    bought = F.col("bought_units")
    returned = F.col("returned_units")
    daily_totals = (
        lines.dropna(subset=["client_id", "order_date"])
        .groupBy("client_id", "product_id", F.col("order_date").alias("return_date"))
        .agg(
            total(F.when(quantity > 0, quantity)).alias("bought_units"),
            (-total(F.when(quantity < 0, quantity))).alias("returned_units"),
        )
    )
    window = Window.partitionBy("client_id", "product_id").orderBy("return_date")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Units are uncovered when they take the running balance below both zero and its previous
    # minimum. This keeps an earlier unmatched return from being counted again in a later one.
    prior_min_balance = F.least(F.min("balance").over(preceding_window), F.lit(0))
    return (
        daily_totals.withColumns(
            {
                "purchase_date": F.max(F.when(bought > 0, F.col("return_date"))).over(
                    window
                ),
                "balance": F.sum(bought - returned).over(window),
            }
        )
        .withColumns(
            {
                "days_since_purchase": F.datediff("return_date", "purchase_date"),
                "uncovered_units": F.greatest(
                    prior_min_balance - F.col("balance"), F.lit(0)
                ),
            }
        )
        .filter(returned > 0)
        .drop("bought_units", "balance")
    )


def returns_to_purchases(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each return to the client's latest purchase, and identify unmatched refunds.

    Returns one row per `client_id`, `product_id` and `return_date` with `returned_units`; the
    latest `purchase_date` up to that day and the `days_since_purchase`, both null if there is
    none; and `uncovered_units`, the excess over what the client had bought and not yet returned.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return star.lines_per(["client_id", "product_id"], match_returns)
