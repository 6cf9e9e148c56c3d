"""Order line quality checks for errors that the fact table's keys do not prevent."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.casts import parse
from tillhouse.functions.dates import day, map_date
from tillhouse.operators.cleaning import conform, empty_as_null
from tillhouse.operators.skew import transform_by_key
from tillhouse.quality.keys import find_orphans
from tillhouse.schema import CLIENTS, ORDERS, PRODUCTS, STORES, Table
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.tables import StoredTable
from tillhouse.star import StarSchema, open_star_schema


def validate_order_lines(
    dump: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return distinct raw lines with their `copies` count and failure `reasons`, empty if valid."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return (
            empty_as_null(df).groupBy(*ORDERS.columns).agg(F.count("*").alias("copies"))
        )

    lines = transform_by_key(dump, ["order_id"], count_duplicates)
    flagged_lines, is_orphan = find_orphans(lines, ORDERS, parents)
    cast_fails = {
        name: F.isnotnull(name) & parse(F.col(name), ORDERS.columns[name]).isNull()
        for name in ("quantity", "order_date")
    }
    violations = {
        "no_product": F.isnull("product_id"),
        "bad_quantity": cast_fails["quantity"],
        "bad_date": cast_fails["order_date"],
        "unknown_product": is_orphan["product_id"],
        "unknown_client": is_orphan["client_id"],
        "unknown_store": is_orphan["store_id"],
    }
    reasons = F.concat_ws(
        ",", *[F.when(fails, reason) for reason, fails in violations.items()]
    )
    return flagged_lines.select(*lines.columns, reasons.alias("reasons"))


def find_order_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders with multiple clients, stores or dates, or with a duplicate product.

    Lines are pre-aggregated by order and value, so even a very large order is spread across tasks.
    """
    is_product, is_client, is_store, is_date = (
        F.col("field") == field for field in range(4)
    )
    values = F.array("product_id", "client_id", "store_id", F.unix_date("order_date"))
    return (
        lines.filter(F.isnotnull("order_id"))
        .select("order_id", F.posexplode(values).alias("field", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("order_id", "field", "value")
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(F.when(is_product, F.col("count"))).alias("line_count"),
            F.count_if(is_client).alias("client_count"),
            F.count_if(is_store).alias("store_count"),
            F.count_if(is_date).alias("date_count"),
            F.count_if(is_product & (F.col("count") > 1)).alias("repeated_products"),
        )
        .filter(
            "greatest(client_count, store_count, date_count) > 1 OR repeated_products > 0"
        )
    )


def find_late_lines(snapshots: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Find order-product pairs dated before the dump that precedes their first appearance."""
    # Pack load date and order date (nulls last) into one numeric sort key. Unlike a struct,
    # it lets Spark use hash aggregation instead of sort aggregation.
    days_to_max_date = F.zeroifnull(F.datediff(day(date.max), "order_date") + 1)
    sort_key = (
        F.shiftleft(F.unix_date("load_date").cast("bigint"), 32) - days_to_max_date
    )
    previous_load_date = map_date("load_date", dict(zip(load_dates[1:], load_dates)))
    return (
        snapshots.filter(F.isnotnull("order_id"))
        .withColumn("precedence", sort_key)
        .groupBy("order_id", "product_id")
        .agg(
            F.min_by("order_date", "precedence").alias("order_date"),
            F.min("load_date").alias("load_date"),
        )
        .filter(F.col("order_date") < previous_load_date)
        .withColumn("delay_days", F.datediff("load_date", "order_date"))
    )


def orders_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine order lines that the load drops, cannot cast or cannot match to a dimension.

    Raw values are preserved so that they can be corrected at the source. The `quarantined` and
    `accepted` partitions are written in one pass and published atomically.

    Returns the distinct quarantined lines with their number of `copies` in the dump and their
    comma-separated failure `reasons`.
    """
    star = StarSchema(spark, source_dir)
    parents = star.tables((CLIENTS, PRODUCTS, STORES), keep_copies=True)
    validated_lines = validate_order_lines(
        star.dumps.dump(ORDERS).rows, parents
    ).withColumn(
        "outcome", F.when(F.col("reasons") == "", "accepted").otherwise("quarantined")
    )
    target_table = StoredTable.named(spark, target_dir, "quarantine")
    target_table.replace(
        validated_lines, star.dumps.latest_date(ORDERS), partition_by=["outcome"]
    )
    return target_table.read().filter(F.col("outcome") == "quarantined").drop("outcome")


def order_conflicts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find orders whose lines conflict on client, store or date, or duplicate a product.

    Reports count these orders more than once. Nulls do not count as conflicting values.

    Returns one row per affected `order_id` with its `line_count`, the distinct `client_count`,
    `store_count` and `date_count`, and its `repeated_products`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return star.lines_per(["order_id"], find_order_conflicts)


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving lines, first seen in a later dump than their order date implies.

    The delays show how far back a report can still change. Lines in the first dump and lines
    with a null order date cannot be checked.

    Returns one row per late `order_id` and `product_id` with its `order_date`, its first
    `load_date`, and the `delay_days` between the two.
    """
    source = DumpFolder(spark, source_dir)
    snapshots = conform(source.all_dumps(ORDERS), ORDERS, keep_copies=True)
    return find_late_lines(snapshots, source.load_dates(ORDERS))
