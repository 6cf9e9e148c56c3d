"""Product history (SCD Type 2), which the daily overwrite of the dimension does not retain."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day, map_date
from tillhouse.history.merging import IncrementalLoad, TableState
from tillhouse.operators.cleaning import conform
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import get_latest_per_key, deduplicate_by_key
from tillhouse.schema import OOS, PRODUCTS
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.tables import StoredTable
from tillhouse.star import StarSchema

PRODUCT_HISTORY_SCHEMA = (
    "product_id bigint, version_no int, product_name string, aisle_id bigint, "
    "department_id bigint, valid_from date, valid_to date"
)


def build_product_versions(
    product_dumps: DataFrame,
    load_dates: Sequence[date],
    history: DataFrame | None = None,
) -> DataFrame:
    """Build one version per product and maximal run of consecutive dumps with equal attributes.

    `valid_to` is the date of the first dump after the run, or null. A deleted product that
    reappears starts a new version. Each product has at most one row per dump, which bounds the
    size of the window partitions.

    Args:
        product_dumps: the cleaned product rows for `load_dates`.
        history: existing versions from all earlier dumps, to be extended.
    """
    next_load_date = map_date("load_date", dict(zip(load_dates, load_dates[1:])))
    intervals = deduplicate_by_key(product_dumps, PRODUCTS, ["load_date"]).select(
        *PRODUCTS.columns,
        F.col("load_date").alias("valid_from"),
        next_load_date.alias("valid_to"),
    )
    if history is not None:
        valid_to = F.coalesce("valid_to", day(min(load_dates, default=None)))
        intervals = intervals.unionByName(
            history.drop("version_no").withColumn("valid_to", valid_to)
        )

    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    attributes = F.struct(*PRODUCTS.attributes)
    is_same_version = attributes.eqNullSafe(F.lag(attributes).over(product_window)) & (
        F.col("valid_from") == F.lag("valid_to").over(product_window)
    )
    return (
        intervals.withColumn("is_new", ~is_same_version)
        .withColumn("version_no", F.count_if("is_new").over(product_window).cast("int"))
        .groupBy("product_id", "version_no", *PRODUCTS.attributes)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def extend_history(
    stored: TableState, product_dumps: DataFrame, load_dates: Sequence[date]
) -> None:
    """Extend the stored history with the dumps newer than its latest load date."""
    watermark = stored.load_date()
    if pending := sorted(d for d in load_dates if watermark is None or d > watermark):
        new_dumps = product_dumps.filter(
            F.col("load_date").between(pending[0], pending[-1])
        )
        stored.replace(
            build_product_versions(new_dumps, pending, stored.read()), pending[-1]
        )


def join_versions_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each dated line to the latest product version as of its date, or else the first version.

    Each product's versions (at most one per dump) are collected into an array. This reduces the
    as-of join to a plain lookup that cannot drop or duplicate lines.
    """
    version = F.struct("version_no", "valid_from", "aisle_id", "department_id")
    timelines = versions.groupBy("product_id").agg(
        F.sort_array(F.collect_list(version)).alias("timeline")
    )
    num_started = F.size(
        F.filter("timeline", lambda v: v.valid_from <= F.col("order_date"))
    )
    as_of_version = F.when(
        F.isnotnull("order_date"),
        F.get("timeline", F.greatest(num_started - 1, F.lit(0))),
    )
    return (
        lookup(lines, timelines, "product_id")
        .withColumn("version", as_of_version)
        .select(
            *lines.columns,
            "version.version_no",
            "version.aisle_id",
            "version.department_id",
        )
    )


def add_inferred_products(
    product_dumps: DataFrame, latest_date: date | None, facts: Sequence[DataFrame]
) -> DataFrame:
    """Return `current` products plus a `restored` or `placeholder` row per orphaned product id."""
    referenced_ids = (
        union_all(fact.select("product_id") for fact in facts).dropna().distinct()
    )
    is_current = F.col("load_date") == day(latest_date)
    origin = (
        F.when(F.isnull("load_date"), "placeholder")
        .when(is_current, "current")
        .otherwise("restored")
    )
    return (
        get_latest_per_key(product_dumps, PRODUCTS)
        .join(referenced_ids.withColumn("is_used", F.lit(True)), "product_id", "full")
        .filter(is_current | F.col("is_used"))
        .select(
            *PRODUCTS.columns,
            F.col("load_date").alias("source_load_date"),
            origin.alias("origin"),
        )
    )


def products_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 table with every product version and its validity interval.

    Any backlog is processed in one pass, then the latest dump extends the stored history. A dump
    that arrives late or gains rows is replayed in load date order.

    Returns one row per `product_id` and `version_no` with its attributes, `valid_from`, and the
    exclusive `valid_to`, which is null for a current version.
    """
    source = DumpFolder(spark, source_dir)
    stored = StoredTable.named(
        spark, target_dir, "product_history", PRODUCT_HISTORY_SCHEMA
    )
    state = IncrementalLoad(stored, source.deliveries(PRODUCTS))
    for load_dates in (state.pending[:-1], state.pending[-1:]):
        extend_history(state, _read_product_dumps(source), load_dates)
    return stored.read()


def orders_product_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each order line with its product's aisle and department as of the order date.

    This keeps past sales in their original category when a product is recategorized.

    Returns every line once, with the `version_no`, `aisle_id` and `department_id` selected by
    `join_versions_as_of`. These are null if the line has no date or its product is unknown.
    """
    star = StarSchema(spark, source_dir)
    versions = build_product_versions(
        _read_product_dumps(star.dumps), star.dumps.load_dates(PRODUCTS)
    )
    lines = star.lines().select("order_id", "product_id", "quantity", "order_date")
    return join_versions_as_of(lines, versions)


def inferred_products(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a product dimension in which every row of both fact tables matches exactly one product.

    Inner joins to this dimension drop no sales.

    Returns one row per `product_id` with its attributes, the `source_load_date` they came from,
    and its `origin`: `current`, `restored` from the latest dump that contained it, or an empty
    `placeholder` if it never appeared in a dump.
    """
    star = StarSchema(spark, source_dir)
    latest_date = star.dumps.latest_date(PRODUCTS)
    facts = [star.lines(keep_copies=True), star.table(OOS)]
    stored = StoredTable.named(spark, target_dir, "complete_products")
    stored.replace(
        add_inferred_products(_read_product_dumps(star.dumps), latest_date, facts),
        latest_date,
    )
    return stored.read()


def _read_product_dumps(source: DumpFolder) -> DataFrame:
    return conform(source.all_dumps(PRODUCTS), PRODUCTS, keep_copies=True)
