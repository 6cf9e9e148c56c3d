"""Change data capture for order lines, derived from a source that only sends full dumps.

A line is keyed by order and product. Its state consists of its net units and its minimum non-null
client, store and date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.functions.measures import total
from tillhouse.history.merging import IncrementalLoad, TableState, validate_load_order
from tillhouse.operators.changes import compare_with_previous
from tillhouse.operators.cleaning import clean, conform, cast_to_warehouse_types
from tillhouse.operators.skew import transform_by_key
from tillhouse.schema import ORDERS
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.tables import StoredTable

KEYED_ORDERS_SCHEMA = (
    "order_id bigint, product_id bigint, units bigint, client_id bigint, store_id bigint, "
    "order_date date, inserted_on date, updated_on date"
)

_LINE_KEY = ["order_id", "product_id"]
_ATTRIBUTES = ["client_id", "store_id", "order_date"]


def derive_changes(dumps: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive raw order dumps."""
    cleaned = clean(dumps, ORDERS, keep_copies=True).filter(F.isnotnull("order_id"))
    compared = cast_to_warehouse_types(
        compare_with_previous(cleaned, load_dates), ORDERS
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        compared.groupBy("load_date", *_LINE_KEY)
        .agg(
            F.when(F.bool_or("in_old"), _aggregate_line_state(F.col("in_old"))).alias(
                "old"
            ),
            F.when(F.bool_or("in_new"), _aggregate_line_state(F.col("in_new"))).alias(
                "new"
            ),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "load_date",
            *_LINE_KEY,
            change_type.alias("change_type"),
            old.units.alias("old_units"),
            new.units.alias("new_units"),
            *[F.coalesce(new, old)[name].alias(name) for name in _ATTRIBUTES],
        )
    )


def merge_orders(stored: TableState, dump: DataFrame, load_date: date) -> None:
    """Merge one raw dump into the keyed fact table so that they match. The merge is idempotent.

    Cleaning, aggregation and the join share a single shuffle of the dump.
    """
    validate_load_order(stored, load_date)
    load_date_col = day(load_date)

    def aggregate_lines(df: DataFrame) -> DataFrame:
        return (
            conform(df, ORDERS)
            .groupBy(*_LINE_KEY)
            .agg(_aggregate_line_state(F.lit(True)).alias("new"))
        )

    incoming = transform_by_key(
        dump.dropna(subset=_LINE_KEY), _LINE_KEY, aggregate_lines
    )
    is_unchanged = F.col("new").eqNullSafe(F.struct("units", *_ATTRIBUTES))
    merged = incoming.join(stored.read(), _LINE_KEY, "left").select(
        *_LINE_KEY,
        "new.*",
        F.coalesce("inserted_on", load_date_col).alias("inserted_on"),
        F.when(is_unchanged, F.col("updated_on"))
        .otherwise(load_date_col)
        .alias("updated_on"),
    )
    stored.replace(merged, load_date)


def orders_change_feed(
    spark: SparkSession, source_dir: str, since: date | None = None
) -> DataFrame:
    """Convert the full daily order dumps into a change feed of inserts, updates and deletes.

    Downstream systems can apply the feed instead of reloading the whole table. If `since` is set,
    the feed starts at that load date and only the latest of the earlier dumps is read.

    Returns one row per `load_date` and line that changed since the previous dump: `change_type`,
    `old_units`, `new_units`, and the line's client, store and date (last known values for deletes).
    """
    source = DumpFolder(spark, source_dir)
    load_dates = source.load_dates(ORDERS)
    dumps = source.all_dumps(ORDERS).filter(F.isnotnull("order_id"))
    if earlier_dates := [
        load_date for load_date in load_dates if since and load_date < since
    ]:
        load_dates = load_dates[len(earlier_dates) - 1 :]
        dumps = dumps.filter(F.col("load_date") >= day(earlier_dates[-1]))
    return transform_by_key(
        dumps, ["order_id"], lambda df: derive_changes(df, load_dates)
    )


def orders_merge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge each new order dump into a keyed fact table that tracks when each line last changed.

    Late-arriving lines are inserted, corrected lines updated and missing lines deleted. Each dump
    is committed separately, so an interrupted run resumes where it stopped. A dump that arrives
    late or gains rows is replayed in load date order.

    Returns one row per `order_id` and `product_id` with its state, `inserted_on` and `updated_on`.
    A deleted line that reappears is treated as a new insert.
    """
    source = DumpFolder(spark, source_dir)
    stored = StoredTable.named(spark, target_dir, "keyed_orders", KEYED_ORDERS_SCHEMA)
    state = IncrementalLoad(stored, source.deliveries(ORDERS))
    for load_date in state.pending:
        merge_orders(state, source.dump(ORDERS, load_date).rows, load_date)
    return stored.read()


def _aggregate_line_state(condition: Column) -> Column:
    """Aggregate a line's state over the rows that satisfy `condition`."""
    return F.struct(
        total(F.when(condition, F.col("quantity"))).alias("units"),
        *[F.min(F.when(condition, F.col(name))).alias(name) for name in _ATTRIBUTES],
    )
