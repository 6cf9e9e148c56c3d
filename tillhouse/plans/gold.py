"""Gold layer: cast to warehouse types and overwrite the dimension and fact tables.

Each `gold_` job overwrites one table directly from its latest dump and returns the result. Cleaning
does not enforce key constraints: null, duplicate and orphan IDs are left for the audit to report.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schema
from tillhouse.concurrency import for_each_table
from tillhouse.operators.cleaning import cast_to_warehouse_types
from tillhouse.operators.frames import union_all
from tillhouse.operators.responses import explode_response_records
from tillhouse.plans.silver import write_snapshot
from tillhouse.schema import ALL_TABLES, OOS, ORDERS, Table
from tillhouse.sources.dumps import Dump, DumpFolder
from tillhouse.sources.layers import FileWarehouse, Lake, Warehouse
from tillhouse.sources.tables import NotStoredError
from tillhouse.star import StarSchema


def serve_snapshot(
    lake: Lake, warehouse: Warehouse, table: Table, load_date: date | None
) -> None:
    """Overwrite a warehouse table with one run date's snapshot, cast to warehouse types."""
    warehouse.replace(
        table,
        cast_to_warehouse_types(lake.silver(table).read_date(load_date), table),
        load_date,
    )


def roll_back(
    lake: Lake, warehouse: Warehouse, table: Table, run_date: date | None = None
) -> None:
    """Roll a warehouse table back to an earlier snapshot, by default the second most recent.

    If only one snapshot exists, it is restored. Only the selected snapshot is read and none are
    deleted, so passing a later date rolls forward again.
    """
    if not (snapshot_dates := lake.silver(table).dates()):
        raise NotStoredError(f"{table.name} has no snapshot to go back to")
    serve_snapshot(lake, warehouse, table, run_date or snapshot_dates[-2:][0])


def describe_columns(df: DataFrame, table: Table) -> DataFrame:
    """Profile each declared column's type, row and null counts, and min/max in a single scan."""
    dtypes = dict(df.dtypes)
    column_stats = [
        F.struct(
            F.lit(table.warehouse_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(dtypes[name]).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
        )
        for name in table.columns
    ]
    return df.agg(F.array(column_stats).alias("summaries")).select(
        F.inline("summaries")
    )


def silver_to_warehouse(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite all nine warehouse tables from their silver snapshots and profile their columns.

    Casting preserves the row count. Any snapshot missing from the lake is first built from its
    dump.

    Returns one row per warehouse table and declared column: its `data_type`, `row_count`,
    `null_count`, and `min_value` and `max_value` as strings.
    """
    source = DumpFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)
    warehouse = FileWarehouse(spark, warehouse_dir)

    def load_table(table: Table) -> DataFrame:
        dump = source.dump(table, run_date)
        if dump.load_date not in lake.silver(table).dates():
            raw_df = explode_response_records(dump.rows) if table is OOS else dump.rows
            write_snapshot(lake, table, Dump(dump.load_date, raw_df))
        serve_snapshot(lake, warehouse, table, dump.load_date)
        return describe_columns(warehouse.read(table), table)

    return union_all(
        for_each_table(spark, ALL_TABLES, load_table).results_or_raise().values()
    )


def build_table(
    spark: SparkSession, source_dir: str, table: Table, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite one warehouse table directly from its latest dump and return its contents."""
    star = StarSchema(spark, source_dir)
    warehouse = FileWarehouse(spark, warehouse_dir)
    warehouse.replace(table, star.table(table), star.load_date(table))
    return warehouse.read(table)


def gold_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `fct_orders`: deduplicate, drop lines without a product, and cast quantity and date.

    Deduplication runs before casting, so lines that differ only in formatting are both kept. An
    unparseable quantity or date becomes null and the row is kept, as are returns and orphan IDs.
    """
    return build_table(spark, source_dir, ORDERS, warehouse_dir)


def gold_oos(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `fct_oos`: deduplicate and cast the records from the latest day's API responses.

    The fact table contains only that load, including late-arriving and unparseable records, and is
    empty if the load had no records. `oos_history_merge` retains earlier loads.
    """
    return build_table(spark, source_dir, OOS, warehouse_dir)


def gold_clients(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_clients`: deduplicate, drop accounts without a name, and trim names."""
    return build_table(spark, source_dir, schema.CLIENTS, warehouse_dir)


def gold_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_products`: deduplicate, drop products without a name, and trim names."""
    return build_table(spark, source_dir, schema.PRODUCTS, warehouse_dir)


def gold_stores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_stores`: deduplicate only, as stores have no name column to filter on."""
    return build_table(spark, source_dir, schema.STORES, warehouse_dir)


def gold_aisles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_aisles`: deduplicate, drop aisles without a name, and trim names."""
    return build_table(spark, source_dir, schema.AISLES, warehouse_dir)


def gold_departments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_departments`: deduplicate, drop departments without a name, and trim names."""
    return build_table(spark, source_dir, schema.DEPARTMENTS, warehouse_dir)


def gold_location_areas(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_location_areas`: deduplicate, drop areas without a name, and trim names."""
    return build_table(spark, source_dir, schema.LOCATION_AREAS, warehouse_dir)


def gold_store_types(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build `dim_store_types`: deduplicate, drop store types without a name, and trim names."""
    return build_table(spark, source_dir, schema.STORE_TYPES, warehouse_dir)
