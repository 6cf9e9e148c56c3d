"""Order header fact table, derived from the source's order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count, net_units
from tillhouse.schema import ORDERS
from tillhouse.sources.tables import StoredTable
from tillhouse.star import open_star_schema

_CLIENT, _STORE, _DATE = range(3)


def derive_headers(lines: DataFrame) -> DataFrame:
    """Return one row per order with the most frequent client, store and date among its lines.

    Nulls are ignored, and ties go to the smallest value. Lines are pre-aggregated per order and
    value, so even a very large order is spread over many tasks.
    """
    value = F.col("value")
    frequency = F.col("line_count")

    def when_field(field: int, column: Column) -> Column:
        return F.when(F.col("field") == field, column)

    def get_mode(field: int) -> Column:
        return F.min(
            when_field(field, F.when(value.isNotNull(), F.struct(-frequency, value)))
        )["value"]

    fields = F.array("client_id", "store_id", F.unix_date("order_date"))
    distinct_counts = [
        F.count(when_field(field, value)) for field in (_CLIENT, _STORE, _DATE)
    ]
    return (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("order_id", "client_id", "store_id", "order_date")
        .agg(line_count(), net_units())
        .select(
            "order_id", frequency, "units", F.posexplode(fields).alias("field", "value")
        )
        .groupBy("order_id", "field", "value")
        .agg(F.sum(frequency).alias("line_count"), F.sum("units").alias("units"))
        .groupBy("order_id")
        .agg(
            get_mode(_CLIENT).alias("client_id"),
            get_mode(_STORE).alias("store_id"),
            F.date_from_unix_date(get_mode(_DATE)).alias("order_date"),
            # Every line is counted once per field, so any single field gives the order totals.
            F.sum(when_field(_CLIENT, frequency)).alias("line_count"),
            F.sum(when_field(_CLIENT, F.col("units"))).alias("units"),
            (F.greatest(*distinct_counts) > 1).alias("is_disputed"),
        )
    )


def order_headers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write the order header table, resolving conflicting or missing line values with the mode.

    Each order then has one client, store and date, so orders can be counted and summed without
    a distinct count, and a line that lacks one of the three can look it up.

    Returns one row per `order_id` with `client_id`, `store_id`, `order_date`, `line_count`, net
    `units`, and `is_disputed`, which flags orders whose lines have conflicting values.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    target_table = StoredTable.named(spark, target_dir, "order_headers")
    target_table.replace(
        star.lines_per(["order_id"], derive_headers), star.load_date(ORDERS)
    )
    return target_table.read()
