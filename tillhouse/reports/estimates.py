"""Approximate aggregations using sketches, which stay small regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.measures import line_count, net_units
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import star_join
from tillhouse.schema import ORDERS, PRODUCTS
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.tables import StoredTable
from tillhouse.star import open_star_schema

# 2 ** 13 HyperLogLog registers give a standard error of 1.2%.
HLL_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (50, 90, 99)
# Tracking this many values keeps the frequency error below 0.09% of all rows, so a report
# threshold of 0.75% includes every value above 1% and none below 0.5%.
TRACKED_VALUES = 3000
HEAVY_HITTER_SHARE = 0.0075
_MERGE_GROUPS = 256
_HEAVY_HITTER_COLUMNS = "column_name string, key_value bigint, row_estimate bigint"


def sketch_weekly_reach(
    lines: DataFrame, products: DataFrame, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Compute the line count and a mergeable `clients` HLL sketch per department and week.

    Args:
        raw_lines: order lines before deduplication, which are cheaper to scan for skewed keys.
    """
    valid_lines = lines.dropna(subset=["client_id", "order_date"])
    departments = {"product_id": products.select("product_id", "department_id")}
    return (
        star_join(valid_lines, departments, raw_lines, narrow=True)
        .groupBy("department_id", week_start("order_date").alias("week_start"))
        .agg(
            line_count(),
            F.hll_sketch_agg("client_id", HLL_REGISTER_BITS).alias("clients"),
        )
    )


def estimate_reach(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per department, weekly and overall (null `week_start`)."""
    merged_sketches = weekly_sketches.groupBy("department_id").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("clients").alias("clients"),
    )
    return (
        weekly_sketches.unionByName(merged_sketches, allowMissingColumns=True)
        .withColumn("client_estimate", F.hll_sketch_estimate("clients"))
        .drop("clients")
    )


def estimate_basket_sizes(lines: DataFrame) -> DataFrame:
    """Compute each store's basket count and approximate percentiles of units per basket."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("units", probabilities, QUANTILE_ACCURACY)
    return (
        lines.filter(F.col("quantity") > 0)
        .dropna(subset=["order_id", "store_id"])
        .groupBy("store_id", "order_id")
        .agg(net_units())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("basket_count"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def estimate_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each id column's non-null values with a row share of at least `HEAVY_HITTER_SHARE`.

    All columns are sketched in one scan. The sketches are merged in two stages, so no single
    task has to merge those of every partition.
    """
    if df.isEmpty():
        return create_literal_df(df.sparkSession, [], _HEAVY_HITTER_COLUMNS)
    top_k = int(1 / HEAVY_HITTER_SHARE) * 2
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("all_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES}) {name}")
            for name in columns
        ],
    )
    top_k_exprs = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {TRACKED_VALUES}), {top_k})"
        ).alias(name)
        for name in columns
    ]
    return (
        partial_sketches.agg(F.sum("all_rows").alias("all_rows"), *top_k_exprs)
        .unpivot("all_rows", list(columns), "column_name", "leaders")
        .select(
            "all_rows",
            "column_name",
            F.inline("leaders").alias("key_value", "row_estimate"),
        )
        .filter(F.isnotnull("key_value"))
        .filter(F.col("row_estimate") >= F.col("all_rows") * HEAVY_HITTER_SHARE)
        .drop("all_rows")
    )


def approx_client_reach(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct clients per department and week, and store the sketches for reuse.

    Distinct counts are not additive, but the stored sketches can be merged for any range of weeks
    without rescanning the orders.

    Returns one row per `department_id` and `week_start` (null for the total over all weeks), with
    the exact `line_count` and a `client_estimate` whose standard error is 1.2%.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    target_table = StoredTable.named(spark, target_dir, "weekly_reach")
    products = star.dimension(PRODUCTS)
    raw_lines = star.lines(keep_copies=True)
    weekly_sketches = sketch_weekly_reach(star.lines(), products, raw_lines)
    target_table.replace(weekly_sketches, star.load_date(ORDERS))
    return estimate_reach(target_table.read())


def approx_basket_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of order size for each store.

    Order size is the number of units bought in that store, excluding returns.

    Returns one row per `store_id` with the exact `basket_count` and `p50`, `p90` and `p99`, whose
    relative rank error is at most 0.1%.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return estimate_basket_sizes(star.lines())


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect heavy hitters among the client, product and store ids in the raw order dumps.

    They are often shared or default accounts, which distort per-client metrics and skew joins.
    Every id in at least 1% of the rows is found, and none in less than 0.5% is reported.

    Returns one row per `column_name` and `key_value` with its `row_estimate`.
    """
    order_dumps = DumpFolder(spark, source_dir).all_dumps(ORDERS)
    return estimate_heavy_hitters(order_dumps, ["client_id", "product_id", "store_id"])
