"""The persisted stock-out history."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import distinct_dates
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DatedTable

_COLUMNS = "product_id bigint, date date, first_load_date date, last_load_date date, month date"


class StockOutHistory:
    """One row per product and date with its first and last load dates, partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.stored = DatedTable.named(
            spark, folder, "stock_out_history", _COLUMNS, "month"
        )

    def read(self) -> DataFrame:
        """Read the full history."""
        return self.stored.read().drop("month")

    def pending(self, response_counts: Mapping[date, int]) -> list[date]:
        """Return the load dates that are unmerged or whose response count changed since merging."""
        merged_counts = self._merged()
        return sorted(
            day
            for day, count in response_counts.items()
            if merged_counts.get(str(day)) != count
        )

    def merge(
        self, reports_df: DataFrame, response_counts: Mapping[date, int] | None = None
    ) -> None:
        """Upsert typed reports from any loads, rewriting only the affected month partitions.

        Only the min and max load dates are kept, so merging is idempotent and order-independent.

        Args:
            response_counts: the number of responses in each load that the reports come from.
        """
        merged_counts = self._merged() | {
            str(day): count for day, count in (response_counts or {}).items()
        }
        load_date = F.col("load_date")
        incoming_df = reports_df.withColumns(
            {"first_load_date": load_date, "last_load_date": load_date}
        )
        if not self.stored.finished():
            self.stored.replace_partitions(
                [], _aggregate_load_dates(incoming_df), notes=merged_counts
            )
            return
        updates_df = materialize(_aggregate_load_dates(incoming_df))
        months = distinct_dates(updates_df, "month")
        existing_df = self.stored.read_partitions(months)
        self.stored.replace_partitions(
            months,
            _aggregate_load_dates(existing_df.unionByName(updates_df)),
            notes=merged_counts,
        )

    def _merged(self) -> dict[str, int]:
        return next(reversed(self.stored.notes().values()), {})


def _aggregate_load_dates(df: DataFrame) -> DataFrame:
    return df.groupBy("product_id", "date").agg(
        F.min("first_load_date").alias("first_load_date"),
        F.max("last_load_date").alias("last_load_date"),
        month_start("date").alias("month"),
    )
