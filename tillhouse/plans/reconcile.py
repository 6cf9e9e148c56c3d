"""Reconcile warehouse tables against their source dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions.dates import day
from tillhouse.functions.measures import total
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import in_bounded_tasks
from tillhouse.plans.daily import DailyLoad
from tillhouse.schema import ALL_TABLES, Table
from tillhouse.sources.dumps import DumpFolder, Source
from tillhouse.sources.layers import FileWarehouse, Lake
from tillhouse.star import to_warehouse_rows


def compare_rows(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a single row with both row counts, `missing_rows` and `surplus_rows`.

    The comparison is null-safe, covers all columns and counts duplicates. One aggregation handles
    both directions, whereas `exceptAll` would need one for each. The task count scales with the
    stored row count, which is computed eagerly.
    """
    expected = F.col("_expected")
    stored = F.col("_stored")
    tagged_dfs = [
        expected_df.withColumn("_expected", F.lit(1)),
        stored_df.withColumn("_stored", F.lit(1)),
    ]
    return (
        in_bounded_tasks(
            union_all(tagged_dfs), expected_df.columns, 2 * stored_df.count()
        )
        .groupBy(*expected_df.columns)
        .agg(F.count(expected).alias("_expected"), F.count(stored).alias("_stored"))
        .agg(
            total(expected).alias("expected_rows"),
            total(stored).alias("stored_rows"),
            total(F.when(expected > stored, expected - stored)).alias("missing_rows"),
            total(F.when(stored > expected, stored - expected)).alias("surplus_rows"),
        )
    )


def reconcile_warehouse(source: Source, warehouse: FileWarehouse) -> DataFrame:
    """Compare each table's declared columns with its source dump; see `compare_rows`."""

    def reconcile_table(table: Table) -> DataFrame:
        load_date = warehouse.stored(table).load_date()
        expected_df = to_warehouse_rows(source.dump(table, load_date).rows, table)
        counts_df = compare_rows(
            expected_df.select(*table.columns),
            warehouse.read(table).select(*table.columns),
        )
        return counts_df.select(
            F.lit(table.name).alias("table_name"),
            day(load_date).alias("load_date"),
            "*",
        )

    reports = for_each_table(
        warehouse.spark, ALL_TABLES, reconcile_table
    ).results_or_raise()
    return union_all(reports.values())


def load_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Verify that no rows were lost, duplicated or altered while loading the warehouse.

    Row counts alone cannot detect a name corrupted in a CSV file. This job recomputes each table
    directly from its dump, bypassing the lake, and compares it row by row with the stored table.
    Without `warehouse_dir` it runs and checks a trial load, which helps validate a new source.

    Returns one row per table with its current `load_date`, `expected_rows`, `stored_rows`,
    `missing_rows` and `surplus_rows`. An altered row counts as both missing and surplus.
    """
    source = DumpFolder(spark, source_dir)
    warehouse = FileWarehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        DailyLoad(source, Lake(spark), warehouse).load_tables()
    return reconcile_warehouse(source, warehouse)
