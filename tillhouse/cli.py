"""Command-line interface for running the daily load, its individual stages, or any job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import TablesFailedError, for_each_table
from tillhouse.jobs import JOBS
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.bronze import land_dump
from tillhouse.plans.daily import DailyLoad, IncompleteRunError, load_run_dates
from tillhouse.plans.database import DatabaseSource, DatabaseWarehouse, extract_table
from tillhouse.plans.erasure import erase_clients
from tillhouse.plans.gold import roll_back, serve_snapshot
from tillhouse.plans.refresh import refresh_report, refresh_warehouse
from tillhouse.plans.silver import clean_landing, write_missing_snapshots
from tillhouse.plans.upkeep import compact
from tillhouse.quality.keys import audit_warehouse
from tillhouse.schema import ALL_TABLES, SHOP_TABLES, Table
from tillhouse.session import build_session
from tillhouse.sources.dumps import DumpFolder, Source
from tillhouse.sources.jdbc import Database
from tillhouse.sources.layers import FileWarehouse, Lake, Warehouse

_log = logging.getLogger(__name__)

EXIT_TABLES_FAILED = 1
EXIT_KEYS_VIOLATED = 3
EXIT_DELETION_PENDING = 4

_TABLES = {table.name: table for table in ALL_TABLES}
# Optional job parameters, mapped to the functions that parse their command-line values.
_JOB_PARAMETERS = {
    "lake_dir": str,
    "warehouse_dir": str,
    "target_dir": str,
    "database": Path,
    "run_date": date.fromisoformat,
    "asked_date": date.fromisoformat,
    "since": date.fromisoformat,
    "files_per_batch": int,
    "share": float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options) or 0
    except TablesFailedError as error:
        _log.error("not finished: %s", ", ".join(table.name for table in error.errors))
        return EXIT_TABLES_FAILED


def _run_daily_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land, clean and load all nine sources, then audit key constraints."""
    source = _create_source(spark, options)
    warehouse = _warehouse(spark, options)
    lake = Lake(spark, options.lake_dir)
    daily_load = DailyLoad(source, lake, warehouse, options.run_date, options.resume)
    try:
        return _report_validation_result(daily_load.run())
    except IncompleteRunError as error:
        _report_validation_result(error.report)
        raise


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill the daily load for multiple dates, continuing when a source is missing."""
    lake = Lake(spark, options.lake_dir)
    warehouse = FileWarehouse(spark, options.warehouse_dir)
    report_df = load_run_dates(
        _create_source(spark, options), lake, warehouse, options.run_dates
    )
    exit_code = _report_validation_result(report_df)
    return (
        exit_code
        if report_df.filter("status = 'missing'").isEmpty()
        else EXIT_TABLES_FAILED
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract one table from the shop database to Parquet over parallel JDBC connections."""
    database = _load_database_config(spark, options.source_db)
    extract_table(
        database, _TABLES[options.table], options.target_dir, options.connections
    )


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the source data for a run date in the Bronze layer as CSV and JSON."""
    source = _create_source(spark, options)
    lake = Lake(spark, options.lake_dir)
    run_date = options.run_date
    _run_for_tables(
        spark,
        options,
        lambda table: land_dump(lake, table, source.dump(table, run_date)),
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the Bronze files for a run date and write them as Silver snapshots."""
    lake = Lake(spark, options.lake_dir)
    _run_for_tables(
        spark, options, lambda table: clean_landing(lake, table, options.run_date)
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the warehouse tables with the snapshots for a run date."""
    lake = Lake(spark, options.lake_dir)
    warehouse = _warehouse(spark, options)
    _run_for_tables(
        spark,
        options,
        lambda table: serve_snapshot(lake, warehouse, table, options.run_date),
    )


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back warehouse tables to an earlier snapshot after a bad load."""
    lake = Lake(spark, options.lake_dir)
    warehouse = _warehouse(spark, options)
    _run_for_tables(
        spark, options, lambda table: roll_back(lake, warehouse, table, options.to_date)
    )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write missing shop table snapshots directly from the source, bypassing the Bronze layer."""
    lake = Lake(spark, options.lake_dir)
    write_missing_snapshots(
        _create_source(spark, options), lake, options.run_date
    ).results_or_raise()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fully refresh the shop tables in a Parquet warehouse from the source, bypassing the lake."""
    warehouse = FileWarehouse(spark, options.warehouse_dir)
    table_results = refresh_warehouse(
        _create_source(spark, options), warehouse, options.run_date
    )
    refresh_report(warehouse, table_results).show(truncate=False)
    table_results.results_or_raise()


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate the warehouse's fifteen primary and foreign key constraints."""
    return _report_validation_result(audit_warehouse(spark, _warehouse(spark, options)))


def _list_unused_dirs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the directories left by superseded or aborted writes, for a retention job to delete."""
    lake = Lake(spark, options.lake_dir)
    warehouse = FileWarehouse(spark, options.warehouse_dir)
    for table in ALL_TABLES:
        for stored_table in (
            lake.bronze(table),
            lake.silver(table),
            warehouse.stored(table),
        ):
            for unused_dir in stored_table.unused_folders(options.keep):
                print(f"{stored_table.root}/{unused_dir}")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in Silver snapshots into fewer files of a target size."""
    lake = Lake(spark, options.lake_dir)
    target_bytes = options.target_mib << 20
    _run_for_tables(
        spark, options, lambda table: compact(lake.silver(table), target_bytes)
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> int:
    """Erase clients from the lake and the warehouse, and print the directories pending deletion."""
    lake = Lake(spark, options.lake_dir)
    warehouse = FileWarehouse(spark, options.warehouse_dir)
    erasure_result = erase_clients(lake, warehouse, spark.read.parquet(options.ids))
    for path in erasure_result.left_behind:
        print(path)
    return EXIT_DELETION_PENDING if erasure_result.left_behind else 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job by name."""
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in _JOB_PARAMETERS
    }
    if "database" in job_kwargs:
        job_kwargs["database"] = _load_database_config(spark, job_kwargs["database"])
    result_df = JOBS[options.job](spark, options.source_dir, **job_kwargs)
    if options.output_dir:
        result_df.write.parquet(options.output_dir)
    else:
        result_df.show(truncate=False)


def _run_for_tables(
    spark: SparkSession, options: argparse.Namespace, func: Callable[[Table], object]
) -> None:
    for_each_table(
        spark, [_TABLES[name] for name in options.tables], func
    ).results_or_raise()


def _report_validation_result(report_df: DataFrame) -> int:
    """Print a per-table or per-key report and return an exit code based on `accepted`."""
    rows = report_df.collect()
    create_literal_df(report_df.sparkSession, rows, report_df.schema.toDDL()).show(
        len(rows), truncate=False
    )
    return 0 if all(row.accepted for row in rows) else EXIT_KEYS_VIOLATED


def _create_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    dump_source = DumpFolder(spark, options.source_dir)
    if options.source_db:
        return DatabaseSource(
            _load_database_config(spark, options.source_db), responses=dump_source
        )
    return dump_source


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.warehouse_db:
        return DatabaseWarehouse(_load_database_config(spark, options.warehouse_db))
    return FileWarehouse(spark, options.warehouse_dir)


def _load_database_config(spark: SparkSession, config_path: Path) -> Database:
    # Read settings from a file to keep passwords out of the process list.
    return Database(spark, **json.loads(config_path.read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    source, lake, warehouse, file_warehouse, tables, required_date, optional_date = (
        parent_parsers
    )
    source.add_argument(
        "--source-dir", required=True, help="folder of dumps and responses"
    )
    source.add_argument(
        "--source-db", type=Path, help="JSON settings of the shop's database"
    )
    lake.add_argument("--lake-dir", required=True, help="folder of the dated snapshots")
    target_group = warehouse.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse-dir", help="folder of a Parquet warehouse")
    target_group.add_argument(
        "--warehouse-db", type=Path, help="JSON settings of a relational warehouse"
    )
    file_warehouse.add_argument(
        "--warehouse-dir", required=True, help="folder of a Parquet warehouse"
    )
    tables.add_argument("--tables", nargs="+", choices=_TABLES, default=list(_TABLES))
    required_date.add_argument("--run-date", type=date.fromisoformat, required=True)
    optional_date.add_argument(
        "--run-date", type=date.fromisoformat, help="default: the latest"
    )

    parser = argparse.ArgumentParser("tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    daily = add_command(
        "daily", _run_daily_load, source, lake, warehouse, optional_date
    )
    daily.add_argument(
        "--resume", action="store_true", help="keep what a stopped run finished"
    )
    backfill = add_command("catch-up", _backfill, source, lake, file_warehouse)
    backfill.add_argument(
        "--run-dates", nargs="+", type=date.fromisoformat, required=True
    )
    extract = add_command("extract", _extract)
    extract.add_argument(
        "--source-db", type=Path, required=True, help="JSON connection settings"
    )
    extract.add_argument(
        "--table", choices=[table.name for table in SHOP_TABLES], default="orders"
    )
    extract.add_argument(
        "--target-dir", required=True, help="gets a folder named as the table"
    )
    extract.add_argument("--connections", type=int, help="default: as in the settings")
    add_command("land", _land, source, lake, tables, required_date)
    add_command("clean", _clean, lake, tables, required_date)
    add_command("load", _load, lake, warehouse, tables, required_date)
    add_command("audit", _audit, warehouse)
    rollback = add_command("rollback", _rollback, lake, warehouse, tables)
    rollback.add_argument(
        "--to-date", type=date.fromisoformat, help="default: the last but one"
    )
    add_command("snapshot", _snapshot, source, lake, optional_date)
    add_command("refresh", _refresh, source, optional_date, file_warehouse)
    unused = add_command("unused", _list_unused_dirs, lake, file_warehouse)
    unused.add_argument(
        "--keep", type=int, default=0, help="superseded versions to leave out"
    )
    add_command("compact", _compact, lake, tables).add_argument(
        "--target-mib", type=int, default=128
    )
    erase = add_command("erase", _erase, lake, file_warehouse)
    erase.add_argument(
        "--ids", required=True, help="Parquet table with the clients' `id`"
    )
    _add_job_parsers(add_command("run", _run_job))
    return parser


def _add_job_parsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source-dir", required=True, help="folder of dumps and responses"
        )
        subparser.add_argument(
            "--output-dir", help="new folder for the result; default: print a part"
        )
        for parameter in inspect.signature(job).parameters:
            if arg_type := _JOB_PARAMETERS.get(parameter):
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(flag, type=arg_type, default=argparse.SUPPRESS)
