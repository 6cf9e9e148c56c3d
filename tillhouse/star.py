"""Read access to the star schema tables for checks, reports and models.

Job logic takes DataFrames, which the entry points get from the classes here. `StarSchema` cleans
the dumps on the fly, and `LoadedStarSchema` reads a warehouse populated by the daily run, so the
data is cleaned only once for many reports.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions.dates import is_in_dates
from tillhouse.operators.cleaning import (
    clean_and_cluster,
    conform,
    cast_to_warehouse_types,
)
from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.responses import explode_response_records, stock_out_reports
from tillhouse.operators.skew import transform_by_key
from tillhouse.schema import OOS, ORDERS, Table
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.layers import FileWarehouse
from tillhouse.sources.stock_outs import StockOutHistory

Transform = Callable[[DataFrame], DataFrame]


def to_warehouse_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Clean a raw dump, or one day's responses, and cast it to the warehouse types."""
    df = explode_response_records(raw_df) if table is OOS else raw_df
    return cast_to_warehouse_types(clean_and_cluster(df, table), table)


class StarSchema:
    """The star schema built from the latest dumps in `source_dir`, without loading a warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.dumps = DumpFolder(spark, source_dir)

    def load_date(self, table: Table) -> date | None:
        """Return the load date of a table's latest dump."""
        return self.dumps.latest_date(table)

    def table(self, table: Table, keep_copies: bool = False) -> DataFrame:
        """Return the cleaned rows of a dimension or fact table.

        Args:
            keep_copies: allow duplicate rows, which saves a shuffle. Use when duplicates do not
                affect the caller's result.
        """
        raw_df = self.dumps.dump(table).rows
        if keep_copies and table is not OOS:
            return conform(raw_df, table, keep_copies=True)
        return to_warehouse_rows(raw_df, table)

    def tables(
        self, tables: Sequence[Table], keep_copies: bool = False
    ) -> dict[Table, DataFrame]:
        """Read several tables concurrently."""
        read_table = partial(self.table, keep_copies=keep_copies)
        return for_each_table(self.dumps.spark, tables, read_table).results_or_raise()

    def dimension(self, table: Table) -> DataFrame:
        """Return a dimension table deduplicated to one row per key."""
        return deduplicate_by_key(self.table(table, keep_copies=True), table)

    def lines(self, keep_copies: bool = False) -> DataFrame:
        """Return the order line fact table."""
        if keep_copies:
            return self.table(ORDERS, keep_copies)
        return self.lines_per([ORDERS.clustered_by], lambda df: df)

    def lines_per(
        self, keys: Sequence[str], transform: Transform, keep_copies: bool = False
    ) -> DataFrame:
        """Apply `transform` to the order lines. It must not combine rows with different `keys`.

        Duplicate lines share the same keys, so deduplication and the transform share one shuffle.
        Lines with hot keys, such as best sellers, are cleaned per order instead to avoid skew.
        """

        def clean_and_transform(df: DataFrame) -> DataFrame:
            return transform(
                prevent_filter_pushdown(
                    conform(df, ORDERS, keep_copies), "quantity", "order_date"
                )
            )

        def clean_by_order_and_transform(df: DataFrame) -> DataFrame:
            return transform(
                prevent_filter_pushdown(
                    to_warehouse_rows(df, ORDERS), "quantity", "order_date"
                )
            )

        hot_key_transform = (
            None
            if keep_copies or ORDERS.clustered_by in keys
            else clean_by_order_and_transform
        )
        return transform_by_key(
            self.dumps.dump(ORDERS).rows,
            keys,
            clean_and_transform,
            hot_work=hot_key_transform,
        )

    def stock_out_reports(self) -> DataFrame:
        """Return all parseable out-of-stock records, each with at least its first load date."""
        return stock_out_reports(self.dumps.all_dumps(OOS))

    def reports_of_loads(self, load_dates: Sequence[date]) -> DataFrame:
        """Return the parseable out-of-stock records for the given load dates."""
        responses_df = self.dumps.all_dumps(OOS)
        return stock_out_reports(
            responses_df.filter(is_in_dates("load_date", load_dates))
        )

    def stock_outs(self) -> DataFrame:
        """Return the distinct product and date pairs ever reported out of stock."""
        return self.stock_out_reports().select("product_id", "date").distinct()


class LoadedStarSchema(StarSchema):
    """The star schema read from a Parquet warehouse.

    The stock-out fact table holds only one day. Earlier stock-outs come from the stock-out history
    in the warehouse folder where available, and from the raw responses otherwise.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str):
        super().__init__(spark, source_dir)
        self._warehouse = FileWarehouse(spark, warehouse_dir)

    def load_date(self, table: Table) -> date | None:
        """Return a warehouse table's latest load date."""
        return self._warehouse.stored(table).load_date()

    def table(self, table: Table, keep_copies: bool = False) -> DataFrame:
        """Read a dimension or fact table from the warehouse."""
        return self._warehouse.read(table)

    def lines(self, keep_copies: bool = False) -> DataFrame:
        """Read the order line fact table from the warehouse."""
        return self.table(ORDERS)

    def lines_per(
        self, keys: Sequence[str], transform: Transform, keep_copies: bool = False
    ) -> DataFrame:
        """Apply `transform` to the order lines. It must not combine rows with different `keys`."""
        return transform_by_key(self.lines(), keys, transform)

    def stock_out_reports(self) -> DataFrame:
        """Return all parseable out-of-stock records, each with at least its first load date."""
        history = StockOutHistory(self.dumps.spark, self._warehouse.root)
        if not history.stored.finished():
            return super().stock_out_reports()
        history_df = history.read().select(
            F.col("first_load_date").alias("load_date"), *OOS.columns
        )
        pending_dates = history.pending(self.dumps.deliveries(OOS))
        return history_df.unionByName(self.reports_of_loads(pending_dates))


def open_star_schema(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> StarSchema:
    """Open the star schema from `warehouse_dir` if given, otherwise from the latest dumps."""
    if warehouse_dir:
        return LoadedStarSchema(spark, source_dir, warehouse_dir)
    return StarSchema(spark, source_dir)
