"""An aggregate table of daily store totals, kept in sync with late, corrected and deleted lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import line_count, net_units
from tillhouse.operators.frames import distinct_dates
from tillhouse.operators.joins import lookup
from tillhouse.schema import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DatedTable
from tillhouse.star import StarSchema, to_warehouse_rows

_TOTALS_SCHEMA = (
    "store_id bigint, order_date date, line_count bigint, units bigint, month date"
)


class StoreDayTotals:
    """Line counts and net units per store and order date, partitioned by month. Keeps null keys."""

    def __init__(self, spark: SparkSession, target_dir: str | None):
        self.stored = DatedTable.named(
            spark, target_dir, "store_day_totals", _TOTALS_SCHEMA, "month"
        )

    def read(self) -> DataFrame:
        """Return the stored totals."""
        return self.stored.read().drop("month")

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Recompute the totals from `lines`, overwriting only the month partitions that changed.

        Returns every group present before or after the refresh, with its new totals and its
        `outcome`: inserted, updated, deleted or kept.
        """
        new_totals = lines.groupBy("store_id", "order_date").agg(
            line_count(), net_units()
        )
        # Struct equality is null-safe, so groups with a null store or date still match.
        join_key = F.struct("store_id", "order_date").alias("group")
        totals = F.struct("line_count", "units")
        outcome = (
            F.when(F.isnull("old"), "inserted")
            .when(F.isnull("new"), "deleted")
            .when(F.col("old") != F.col("new"), "updated")
            .otherwise("kept")
        )
        compared = materialize(
            self.read()
            .select(join_key, totals.alias("old"))
            .join(new_totals.select(join_key, totals.alias("new")), "group", "full")
            .select("group.*", "new.*", outcome.alias("outcome"))
            .withColumn("month", month_start("order_date"))
        )
        with_partition_key = compared.withColumn("folder", F.struct("month"))
        changed = with_partition_key.filter(F.col("outcome") != "kept")
        if changed_months := distinct_dates(changed, "month"):
            active_rows = with_partition_key.filter(F.col("outcome") != "deleted")
            to_write = lookup(
                active_rows, changed.select("folder").distinct(), "folder", "left_semi"
            )
            self.stored.replace_partitions(
                changed_months, to_write.drop("folder", "outcome")
            )
        return compared.drop("month")


def store_day_refresh(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh the daily store totals from the latest dump and report the outcome for each row.

    Only month partitions with a changed total are rewritten. If the table does not exist yet, it is
    first initialized from the earliest dump.

    Returns one row per `store_id` and `order_date` with its refreshed `line_count` and net `units`,
    and its `outcome`: `inserted`, `updated`, `deleted` or `kept`.
    """
    star = StarSchema(spark, source_dir)
    totals = StoreDayTotals(spark, target_dir)
    if not totals.stored.finished():
        totals.refresh(to_warehouse_rows(star.dumps.earliest_dump(ORDERS).rows, ORDERS))
    return totals.refresh(star.lines())
