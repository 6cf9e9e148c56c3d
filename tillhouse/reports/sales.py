"""Sales reports by product, store and time period."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.concurrency import for_each_table, run_concurrently
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import line_count, net_units, total
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup, star_join
from tillhouse.operators.keys import top_n_per_group
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.skew import transform_by_key
from tillhouse.schema import CLIENTS, DIMENSIONS, ORDERS, PRODUCTS, STORES, Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import StoredTable
from tillhouse.star import open_star_schema

# A product gets the first class whose threshold exceeds the unit share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def denormalise_lines(
    lines: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    raw_lines: DataFrame | None = None,
) -> DataFrame:
    """Enrich order lines with names from all seven dimensions, which must have unique keys.

    The outrigger dimensions are joined to products, clients and stores first, so the fact needs
    three joins instead of eight. Each flattened dimension is materialized once.

    Args:
        raw_lines: order lines before deduplication, which are cheaper to scan for skewed keys.
    """
    dims = {table: df.select(*table.columns) for table, df in dimensions.items()}
    areas = dims[schema.LOCATION_AREAS].withColumnRenamed("area_id", "location_area_id")

    def flatten_products() -> DataFrame:
        parents = {
            "aisle_id": dims[schema.AISLES],
            "department_id": dims[schema.DEPARTMENTS],
        }
        joined = star_join(dims[PRODUCTS], parents)
        return materialize(
            joined.select("product_id", "product_name", "aisle", "department")
        )

    def flatten_clients() -> DataFrame:
        joined = lookup(dims[CLIENTS], areas, "location_area_id").select(
            "id", "fullname", "area"
        )
        return materialize(joined.toDF("client_id", "fullname", "client_area"))

    def flatten_stores() -> DataFrame:
        parents = {"store_type_id": dims[schema.STORE_TYPES], "location_area_id": areas}
        joined = star_join(dims[STORES], parents).select("store_id", "type", "area")
        return materialize(joined.toDF("store_id", "store_type", "store_area"))

    flat_dims = run_concurrently(
        lines.sparkSession, flatten_products, flatten_clients, flatten_stores
    )
    enriched = star_join(
        lines, {df.columns[0]: df for df in flat_dims}, raw_lines, narrow=True
    )
    return enriched.select(
        *lines.columns, *[name for df in flat_dims for name in df.columns[1:]]
    )


def roll_up_sales(
    lines: DataFrame, products: DataFrame, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Roll up lines, distinct orders and net units by month, department and aisle, with subtotals.

    Each order is rolled up within its partition, so the final aggregation shuffles only partial
    sums rather than order ids.

    Args:
        raw_lines: order lines before deduplication, which are cheaper to scan for skewed keys.
    """
    group_cols = ["order_month", "department_id", "aisle_id"]
    levels = F.lit(["total", "month", "department", "aisle"])
    masked_cols = {
        col: F.when(F.col("depth") > i, F.col(col)) for i, col in enumerate(group_cols)
    }

    def roll_up_orders(df: DataFrame) -> DataFrame:
        return (
            df.select("*", F.posexplode(levels).alias("depth", "grouping_level"))
            .withColumns(masked_cols)
            .groupBy("order_id", "grouping_level", *group_cols)
            .agg(line_count(), net_units())
        )

    product_lookup = {
        "product_id": products.select("product_id", "department_id", "aisle_id")
    }
    month = month_start("order_date").alias("order_month")
    sales = lines.select("order_id", "product_id", month, "quantity")
    enriched = star_join(sales, product_lookup, raw_lines, narrow=True)
    return (
        transform_by_key(enriched, ["order_id"], roll_up_orders, key_source=raw_lines)
        .groupBy("grouping_level", *group_cols)
        .agg(
            total("line_count").alias("line_count"),
            F.count("order_id").alias("order_count"),
            total("units").alias("units"),
        )
    )


def store_visits(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order, client, store and weekday, giving about one row per order."""
    weekday = (F.weekday("order_date") + 1).alias("weekday")
    visits = lines.groupBy("order_id", "client_id", "store_id", weekday)
    return visits.agg(line_count(), net_units())


def cube_sales(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Cube lines, distinct orders and clients, and net units by store type, area and weekday.

    The `store_visits` rows are partitioned by order, and separately by client, then cubed within
    each partition. This avoids shuffling each id once per grouping set and leaves only additive
    measures for the final aggregation.
    """
    grouping_bits = {"store_type_id": 4, "location_area_id": 2, "weekday": 1}
    masks = list(range(2 ** len(grouping_bits)))
    group_cols = ["grouping_mask", *grouping_bits]
    masked_cols = {
        name: F.when(F.col("grouping_mask").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in grouping_bits.items()
    }
    sums = [total(name).alias(name) for name in ("line_count", "units")]
    enriched = lookup(materialize(visits), stores.select(*STORES.columns), "store_id")

    def cube_by_key(key: str) -> DataFrame:
        def build_cube(df: DataFrame) -> DataFrame:
            exploded = df.withColumn(
                "grouping_mask", F.explode(F.lit(masks))
            ).withColumns(masked_cols)
            return exploded.groupBy(key, *group_cols).agg(*sums)

        return transform_by_key(enriched, [key], build_cube, weight=len(masks))

    order_cube = cube_by_key("order_id")
    client_cube = cube_by_key("client_id").select("client_id", *group_cols)
    counts = [
        F.count("order_id").alias("order_count"),
        F.count("client_id").alias("client_count"),
    ]
    return (
        union_all([order_cube, client_cube])
        .groupBy(*group_cols)
        .agg(*sums, *counts)
        .select(*group_cols, "line_count", "order_count", "client_count", "units")
    )


def daily_store_trend(lines: DataFrame) -> DataFrame:
    """Compute rolling totals per store. Windows run over daily aggregates, not order lines."""
    daily_totals = (
        lines.dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", "order_date")
        .agg(F.count_distinct("order_id").alias("order_count"), net_units())
    )
    window = Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
    units = F.sum("units")
    return daily_totals.withColumns(
        {
            "units_7d": units.over(window.rangeBetween(-6, 0)),
            "units_week_before": F.zeroifnull(units.over(window.rangeBetween(-7, -7))),
            "running_units": units.over(
                window.rangeBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def monthly_area_sales(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum units sold per product, store area and month."""
    sales = lines.filter((F.col("quantity") > 0) & F.isnotnull("order_date"))
    return (
        lookup(
            sales,
            stores.select("store_id", "location_area_id").dropna(),
            "store_id",
            "inner",
        )
        .groupBy(
            "location_area_id",
            month_start("order_date").alias("order_month"),
            "product_id",
        )
        .agg(net_units())
    )


def best_sellers(
    monthly_sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products per area and month from `monthly_area_sales`, with names."""
    group_cols = ["location_area_id", "order_month"]
    ranked = top_n_per_group(
        monthly_sales, group_cols, [F.desc("units"), "product_id"], top_n
    )
    enriched = ranked.join(
        products.select("product_id", "product_name"), "product_id", "left"
    )
    return enriched.select(*group_cols, "place", "product_id", "product_name", "units")


def classify_assortment(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all sold or listed products by units sold and assign ABC classes by cumulative share."""
    sales = lines.select(
        "product_id", F.greatest("quantity", F.lit(0)).alias("quantity")
    )
    assortment = (
        sales.unionByName(
            products.select("product_id").dropna(), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(net_units())
    )
    ranked = with_running_totals(
        assortment,
        [F.desc("units"), "product_id"],
        {"place": F.lit(1), "cumulative_units": F.col("units")},
    )
    total_units = ranked.agg(total("units")).first()[0]
    preceding_units = F.col("cumulative_units") - F.col("units")
    abc_class = F.when(F.col("units") == 0, "unsold")
    for label, percentage in ABC_PERCENTAGES.items():
        abc_class = abc_class.when(
            preceding_units <= (total_units * percentage - 1) // 100, label
        )
    return ranked.withColumn("abc_class", abc_class.otherwise("C"))


def order_lines_wide(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write a denormalised reporting table of all order lines with names from every dimension.

    Duplicate dimension keys cause no fan-out, and lines with unmatched keys get null names.

    Returns every line once, with `product_name`, `aisle`, `department`, `fullname`, `client_area`,
    `store_type` and `store_area`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    dimensions = for_each_table(spark, DIMENSIONS, star.dimension).results_or_raise()
    target_table = StoredTable.named(spark, target_dir, "order_lines_wide")
    wide_lines = denormalise_lines(
        star.lines(), dimensions, star.lines(keep_copies=True)
    )
    target_table.replace(wide_lines, star.load_date(ORDERS))
    return target_table.read()


def department_aisle_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report sales by month, department and aisle, with subtotals and a grand total.

    Returns one row per group with `line_count`, distinct `order_count` and net `units`. Its
    `grouping_level` (`aisle`, `department`, `month` or `total`) distinguishes a subtotal from a
    group whose month, department or aisle is unknown.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return roll_up_sales(
        star.lines(), star.dimension(PRODUCTS), star.lines(keep_copies=True)
    )


def store_type_area_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report sales for every combination of store type, store area and weekday (Monday is 1).

    Returns one row per group with `line_count`, exact `order_count` and `client_count`, and net
    `units`. `grouping_mask` has a bit set for each column that is aggregated over: 4 for the type,
    2 for the area and 1 for the weekday.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return cube_sales(
        star.lines_per(["order_id"], store_visits), star.dimension(STORES)
    )


def store_daily_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each store's daily units with a 7-day rolling sum, a 7-day lag and a running total.

    Returns one row per `store_id` and `order_date` that has order lines, with `order_count`, net
    `units`, `units_7d`, `units_week_before` and `running_units`. Windows are measured in calendar
    days, and a day without lines counts as 0.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return daily_store_trend(star.lines())


def top_products_per_area(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the ten best-selling products per store area and month.

    Returns one row per `location_area_id`, `order_month` and rank (`place`), with `product_id`,
    `product_name` and `units` sold. Returns are excluded, and ties go to the smaller product id.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    stores = star.dimension(STORES)
    monthly_sales = star.lines_per(
        ["product_id"], lambda lines: monthly_area_sales(lines, stores)
    )
    return best_sellers(monthly_sales, star.dimension(PRODUCTS))


def product_abc_classes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify every product as A, B, C or unsold by cumulative share of units.

    Class A covers the first 80% of units sold and class B the next 15%.

    Returns one row per listed or sold `product_id` with its `units`, its rank (`place`), the
    `cumulative_units` through that rank, and its `abc_class`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return classify_assortment(star.lines(), star.table(PRODUCTS, keep_copies=True))
