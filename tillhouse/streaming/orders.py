"""Streaming ingestion of order dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.casts import parse_date
from tillhouse.functions.dates import week_start
from tillhouse.functions.measures import line_count, net_units
from tillhouse.operators.cleaning import clean, cast_to_warehouse_types
from tillhouse.operators.frames import repartition_small_input, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.responses import stock_out_reports
from tillhouse.schema import OOS, ORDERS, STORES
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.tables import StoredTable
from tillhouse.star import StarSchema
from tillhouse.streaming.batch_table import BatchTable, monthly_table, with_month
from tillhouse.streaming.running import catch_up, raw_schema, read_stream

_TOTALS_KEY = ["load_date", "week_start", "location_area_id"]
_TOTALS_COLUMNS = "load_date date, week_start date, location_area_id bigint, line_count bigint, units bigint"
_MATCH_KEY = ["product_id", "order_date"]
_MATCH_COLUMNS = "product_id bigint, order_date date"


class OrderSnapshotSink:
    """Cleans each micro-batch and appends new rows to the snapshot for their load date."""

    def __init__(self, spark: SparkSession, root: str):
        self.snapshots = BatchTable.named(
            spark, root, "orders", raw_schema(ORDERS), "load_date", "order_id"
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.snapshots.append_unseen(
            clean(batch_df, ORDERS, keep_copies=True), batch_id
        )


class WeeklyTotalsSink:
    """Incrementally aggregates new order lines by load date, week and store area."""

    def __init__(self, spark: SparkSession, root: str, stores: DataFrame):
        self.totals = StoredTable.named(spark, root, "totals", _TOTALS_COLUMNS)
        self._lines = OrderSnapshotSink(spark, root)
        self._areas = materialize(stores.select("store_id", "location_area_id"))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Incrementing totals is not idempotent, so commit the batch id with them and skip replays.
        if self.totals.label() == str(batch_id):
            return
        self._lines(batch_df, batch_id)
        lines = cast_to_warehouse_types(
            self._lines.snapshots.read_batch(batch_id), ORDERS
        )
        batch_totals = (
            lookup(lines.dropna(subset=["order_date"]), self._areas, "store_id")
            .withColumn("week_start", week_start("order_date"))
            .groupBy(*_TOTALS_KEY)
            .agg(line_count(), net_units())
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "units")]
        updated = (
            batch_totals.unionByName(self.totals.read())
            .groupBy(*_TOTALS_KEY)
            .agg(*sum_exprs)
        )
        self.totals.replace(updated, batch_id)


class OutOfStockOrderSink:
    """Joins order lines to stock-outs, regardless of arrival order or lateness.

    Each match is emitted once, in the batch where its later side arrives: new lines are joined to
    all stock-outs, and new stock-outs are joined to lines from earlier batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._lines = monthly_table(spark, root, "lines", "order_id", _MATCH_COLUMNS)
        self._outs = monthly_table(spark, root, "stock_outs", "product_id", "date date")
        self._matches = monthly_table(
            spark, root, "matches", "order_id", _MATCH_COLUMNS
        )

    @staticmethod
    def arrivals(orders: DataFrame, responses: DataFrame) -> DataFrame:
        """Union both raw streams into this sink's input so that they share micro-batches."""
        lines = orders.select("order_id", *_MATCH_KEY)
        return union_all([lines, repartition_small_input(responses, "response_id")])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        order_date = parse_date(F.col("order_date")).alias("order_date")
        lines = batch_df.select("order_id", "product_id", order_date).dropna()
        responses = batch_df.select("response_id", "body").dropna()
        self._lines.append_unseen(with_month(lines, "order_date"), batch_id)
        self._outs.append_unseen(
            with_month(stock_out_reports(responses), "date"), batch_id
        )

        stock_outs = self._outs.read_partitions(self._lines.batch_dates(batch_id))
        earlier_lines = self._lines.read_other_batches(
            batch_id, self._outs.batch_dates(batch_id)
        )
        matches = [
            _match_stock_outs(self._lines.read_batch(batch_id), stock_outs),
            _match_stock_outs(earlier_lines, self._outs.read_batch(batch_id)),
        ]
        self._matches.append(union_all(matches), batch_id)

    def read(self) -> DataFrame:
        """Return the distinct matches found so far."""
        return self._matches.read().drop("month")


def stream_orders_to_silver(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean order dumps as their files arrive, deduplicating across batches.

    This lets cleaning finish alongside the extract instead of starting after it.

    Returns the distinct order lines that have a product, per `load_date`. Quantity and order date
    remain strings.
    """
    root = target_dir or scratch_folder(spark, "order_stream")
    sink = OrderSnapshotSink(spark, root)
    catch_up(read_stream(spark, source_dir, ORDERS, files_per_batch), sink, root)
    return sink.snapshots.read()


def stream_area_week_totals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update weekly totals per store area for each order dump as it streams in.

    Store areas come from the latest stores dump as of the start of the call.

    Returns one row per `load_date`, `week_start` (a Monday) and `location_area_id` (null for
    unknown stores), with the `line_count` and net `units` of the distinct lines that have a date.
    """
    root = target_dir or scratch_folder(spark, "weekly_totals_stream")
    sink = WeeklyTotalsSink(
        spark, root, StarSchema(spark, source_dir).dimension(STORES)
    )
    catch_up(read_stream(spark, source_dir, ORDERS, files_per_batch), sink, root)
    return sink.totals.read()


def stream_orders_out_of_stock(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the order and stock-out streams to flag products ordered on an out-of-stock day.

    A match means either the order will not be fulfilled or the report was wrong. Matches are
    retained even if a later dump no longer contains the order line.

    Returns the distinct rows of `order_id`, `product_id` and `order_date`.
    """
    root = target_dir or scratch_folder(spark, "out_of_stock_order_stream")
    sink = OutOfStockOrderSink(spark, root)
    streams = [
        read_stream(spark, source_dir, table, files_per_batch)
        for table in (ORDERS, OOS)
    ]
    catch_up(sink.arrivals(*streams), sink, root)
    return sink.read()


def _match_stock_outs(lines: DataFrame, stock_outs: DataFrame) -> DataFrame:
    stock_out_keys = stock_outs.select("product_id", "date").toDF(*_MATCH_KEY)
    return lookup(lines, stock_out_keys, _MATCH_KEY, "left_semi")
