"""Refresh the warehouse directly from the dumps, reporting failures instead of raising them."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.concurrency import TableResults, for_each_table
from tillhouse.operators.frames import create_literal_df
from tillhouse.schema import SHOP_TABLES, Table
from tillhouse.sources.dumps import Source
from tillhouse.sources.layers import FileWarehouse
from tillhouse.star import to_warehouse_rows

_REPORT_COLUMNS = "table_name string, status string, served_load_date date, row_count bigint, error_text string"


def refresh_warehouse(
    source: Source, warehouse: FileWarehouse, run_date: date | None = None
) -> TableResults[None]:
    """Overwrite the eight shop tables. A table whose dump fails to load keeps its existing data."""

    def refresh_table(table: Table) -> None:
        dump = source.dump(table, run_date)
        warehouse.replace(table, to_warehouse_rows(dump.rows, table), dump.load_date)

    return for_each_table(warehouse.spark, SHOP_TABLES, refresh_table)


def refresh_report(
    warehouse: FileWarehouse, refresh_results: TableResults
) -> DataFrame:
    """Return each table's refresh status, current load date, row count and error, if any."""

    def build_report_row(table: Table) -> tuple:
        stored_table = warehouse.stored(table)
        error = refresh_results.errors.get(table)
        row_count = stored_table.read().count() if stored_table.finished() else 0
        status = "loaded" if error is None else "failed"
        return (
            table.name,
            status,
            stored_table.load_date(),
            row_count,
            error and str(error),
        )

    report_rows = for_each_table(
        warehouse.spark, SHOP_TABLES, build_report_row
    ).results_or_raise()
    return create_literal_df(
        warehouse.spark, list(report_rows.values()), _REPORT_COLUMNS
    )
