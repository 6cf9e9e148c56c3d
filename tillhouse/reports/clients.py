"""Client reports: activity scores, retention, reorders, area flows and duplicate accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day, week_start
from tillhouse.functions.measures import line_count, net_units
from tillhouse.operators.graphs import assign_groups
from tillhouse.operators.joins import lookup, star_join
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.similarity import one_edit_links
from tillhouse.schema import CLIENTS, ORDERS, STORES
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

SCORE_LEVELS = 5


def score_activity(lines: DataFrame, as_of: date | None) -> DataFrame:
    """Compute and score each client's recency, frequency and volume as of a date.

    Scores are based on the fraction of clients with a strictly worse value. That fraction comes
    from a cumulative histogram of the values, which avoids a global ranking of clients.
    """
    clients = materialize(
        lines.filter(F.isnotnull("client_id") & (F.col("order_date") <= day(as_of)))
        .groupBy("client_id")
        .agg(
            F.datediff(day(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("order_count"),
            net_units(),
        )
    )
    client_count = clients.count()
    metrics = {
        "recency": -F.col("recency_days").cast("bigint"),
        "frequency": F.col("order_count"),
        "volume": F.col("units"),
    }
    histograms = (
        clients.select(
            F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
        )
        .groupBy("measure", "merit")
        .count()
    )
    # The running total does not reset between metrics, so subtract `client_count` per earlier one.
    worse_count_expr = f"so_far - count - measure * {client_count}L"
    score_expr = (
        f"int(1 + {SCORE_LEVELS} * ({worse_count_expr}) div {client_count}) AS score"
    )
    cumulative = with_running_totals(
        histograms, ["measure", "merit"], {"so_far": F.col("count")}
    )
    scores = materialize(cumulative.selectExpr("measure", "merit", score_expr))
    score_lookups = {
        name: scores.filter(F.col("measure") == index)
        .drop("measure")
        .toDF(name, f"{name}_score")
        for index, name in enumerate(metrics)
    }
    return star_join(clients.withColumns(metrics), score_lookups).drop(*metrics)


def weekly_retention(lines: DataFrame) -> DataFrame:
    """Compute retention per cohort and week offset. Window partitions have one row per week."""
    cohort_week = F.min("week").over(Window.partitionBy("client_id"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return (
        lines.select("client_id", week_start("order_date").alias("week"))
        .distinct()
        .dropna()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_clients"))
        .withColumn("cohort_clients", cohort_size)
        .withColumn("retention", F.col("active_clients") / F.col("cohort_clients"))
    )


def reorder_statistics(lines: DataFrame) -> DataFrame:
    """Compute purchases, buyers, reorder rate and the exact median reorder gap per product.

    The median is computed from a histogram of gaps, so a best seller needs one row per distinct
    gap length rather than one per purchase.
    """
    purchases = (
        lines.filter(F.col("quantity") > 0)
        .select("client_id", "product_id", "order_date")
        .dropna()
        .distinct()
    )
    date_window = Window.partitionBy("client_id", "product_id").orderBy("order_date")
    gap = F.col("gap")
    histogram = (
        purchases.withColumn(
            "gap", F.datediff("order_date", F.lag("order_date").over(date_window))
        )
        .groupBy("product_id", "gap")
        .agg(F.count("*").alias("purchases"), F.count(gap).alias("reorders"))
    )
    gap_window = Window.partitionBy("product_id").orderBy(gap)
    full_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("reorders").over(gap_window) - F.sum("reorders").over(
        full_window
    )
    lower_median = F.min(F.when(F.col("past_half") >= 0, gap))
    upper_median = F.min(F.when(F.col("past_half") > 0, gap))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy("product_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(F.col("purchases") - F.col("reorders")).alias("buyers"),
            (F.sum("reorders") / F.sum("purchases")).alias("reorder_rate"),
            ((lower_median + upper_median) / 2).alias("median_gap_days"),
        )
    )


def area_flows(lines: DataFrame, clients: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by home and store area, pre-aggregating lines before the dimension joins."""
    home_area = F.col("location_area_id").alias("home_area_id")
    store_area = F.col("location_area_id").alias("store_area_id")
    sales_with_areas = star_join(
        lines.groupBy("client_id", "store_id").agg(line_count(), net_units()),
        {
            "client_id": clients.select(F.col("id").alias("client_id"), home_area),
            "store_id": stores.select("store_id", store_area),
        },
    )
    home_area_line_count = F.sum("line_count").over(Window.partitionBy("home_area_id"))
    return (
        sales_with_areas.groupBy("home_area_id", "store_area_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("client_id").alias("client_count"),
            F.sum("units").alias("units"),
        )
        .withColumn("line_share", F.col("line_count") / home_area_line_count)
    )


def group_duplicates(clients: DataFrame) -> DataFrame:
    """Transitively group clients in the same area whose names are within edit distance 1.

    Case and repeated spaces are ignored. Clients with identical names share one node, so a name
    is compared only once, however many accounts have it.
    """
    normalized = materialize(
        clients.select(
            "id",
            F.col("location_area_id").alias("block"),
            F.nullif(F.regexp_replace(F.lower("fullname"), " +", " "), F.lit("")).alias(
                "text"
            ),
        )
    )
    names = materialize(
        normalized.dropna().groupBy("block", "text").agg(F.min("id").alias("id"))
    )
    members = lookup(
        normalized, names.withColumnRenamed("id", "node"), ["block", "text"]
    ).select("id", F.coalesce("node", "id").alias("node"))
    return assign_groups(members, one_edit_links(names)).select(
        "id", "group_id", "group_size"
    )


def client_activity_scores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every client from 1 to 5 on order recency, frequency and volume.

    Each score is the client's quintile, with 5 the best; ties get the same score. Lines dated
    after the run date are excluded.

    Returns one row per `client_id` with `recency_days`, `order_count`, net `units`, and
    `recency_score`, `frequency_score` and `volume_score`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return score_activity(star.lines(), star.load_date(ORDERS))


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of each weekly client cohort that orders again in each later week.

    Returns one row per `cohort_week` (the Monday of a client's first week) and `week_offset`
    with any activity: `active_clients`, `cohort_clients` and their ratio, `retention`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return weekly_retention(star.lines(keep_copies=True))


def product_reorder_rate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how often and how soon clients reorder each product.

    A purchase is a distinct client, product and date with a positive quantity. Every purchase
    after the client's first of that product is a reorder.

    Returns one row per `product_id` with `purchases`, `buyers`, `reorder_rate`, and the exact
    `median_gap_days` between a reorder and the previous purchase.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return star.lines_per(["product_id"], reorder_statistics, keep_copies=True)


def client_area_flows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down sales by the client's home area and the store's area.

    Returns one row per `home_area_id` and `store_area_id` (null if the area is unknown), with
    `line_count`, `client_count`, net `units`, and the `line_share` within the home area.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return area_flows(star.lines(), star.dimension(CLIENTS), star.dimension(STORES))


def client_duplicate_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group likely duplicate accounts by fuzzy name matching within each area.

    Returns one row per client `id` with its `group_id` (the smallest id in the group) and
    `group_size`. See `group_duplicates` for how names are compared.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return group_duplicates(star.dimension(CLIENTS))
