"""Daily pipeline: ingest, clean and cast all nine sources, then audit the star schema's keys."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import TablesFailedError, for_each_table
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.bronze import land_dump
from tillhouse.plans.gold import serve_snapshot
from tillhouse.plans.silver import clean_landing, is_snapshot_current
from tillhouse.quality.keys import audit_warehouse
from tillhouse.schema import ALL_TABLES, Table
from tillhouse.sources.dumps import DumpFolder, MissingDumpError, Source
from tillhouse.sources.layers import FileWarehouse, Lake, Warehouse

_log = logging.getLogger(__name__)

_REPORT_COLUMNS = (
    "table_name string, load_date date, bronze_rows bigint, silver_rows bigint, "
    "gold_rows bigint, key_violations bigint, accepted boolean"
)
_CATCH_UP_COLUMNS = (
    "run_date date, table_name string, status string, served_load_date date, gold_rows bigint, "
    "key_violations bigint, accepted boolean"
)


class IncompleteRunError(TablesFailedError):
    """Raised when some tables in a daily run fail to load. `report` covers all tables."""

    def __init__(self, errors: Mapping[Table, Exception], report: DataFrame):
        super().__init__(errors)
        self.report = report


@dataclass(frozen=True)
class TableLoadStats:
    """Per-stage row counts for one table. After a failed load, only `gold_rows` is set."""

    load_date: date | None
    bronze_rows: int | None
    silver_rows: int | None
    gold_rows: int


@dataclass(frozen=True)
class DailyLoad:
    """A single pipeline run from a source through the lake into the warehouse.

    Attributes:
        run_date: the date of the dumps to load. Defaults to each source's latest date.
        resume: resume an interrupted run, reusing completed Bronze partitions and Silver snapshots.
    """

    source: Source
    lake: Lake
    warehouse: Warehouse
    run_date: date | None = None
    resume: bool = False

    def run(self) -> DataFrame:
        """Load and audit all tables, and return a report with one row per table.

        Key violations are reported but do not stop the load. A table that fails, or whose dump is
        missing, keeps its last successfully loaded data. The other tables and the key audit still
        complete, and then `IncompleteRunError` is raised with the report attached.
        """
        spark = self.lake.spark
        outcome = for_each_table(spark, ALL_TABLES, self.load_table)
        violations, gold_counts = Counter(), {}
        for audit_row in audit_warehouse(
            spark, self.warehouse, count_rows=True
        ).collect():
            violations[audit_row.table_name] += audit_row.violations
            gold_counts[audit_row.table_name] = audit_row.table_rows
        accepted = violations.total() == 0 and not outcome.errors
        stats_by_table = {
            table: self._unchanged(table, gold_counts) for table in outcome.errors
        }
        for table, stats in outcome.results.items():
            stats_by_table[table] = replace(stats, gold_rows=gold_counts[table.name])
        rows = [
            (
                table.name,
                *astuple(stats_by_table[table]),
                violations[table.name],
                accepted,
            )
            for table in ALL_TABLES
        ]
        report = create_literal_df(spark, rows, _REPORT_COLUMNS)
        if outcome.errors:
            first_error = next(iter(outcome.errors.values()))
            raise IncompleteRunError(outcome.errors, report) from first_error
        return report

    def load_tables(self) -> dict[Table, TableLoadStats]:
        """Load all nine tables concurrently, skipping the audit."""
        return for_each_table(
            self.lake.spark, ALL_TABLES, self.load_table
        ).results_or_raise()

    def load_table(self, table: Table) -> TableLoadStats:
        """Load one table through all stages, each reading the previous stage's output."""
        bronze = self.lake.bronze(table)
        silver = self.lake.silver(table)
        dump = self.source.dump(table, self.run_date)
        load_date = dump.load_date

        reuse_bronze = self.resume and load_date in bronze.dates()
        bronze_count = (
            bronze.read_date(load_date).count()
            if reuse_bronze
            else land_dump(self.lake, table, dump)
        )
        if reuse_bronze and is_snapshot_current(self.lake, table, load_date):
            silver_count = silver.read_date(load_date).count()
        else:
            silver_count = clean_landing(self.lake, table, load_date)
        serve_snapshot(self.lake, self.warehouse, table, load_date)

        # Casting preserves the row count. `run` replaces `gold_rows` with the audited count.
        stats = TableLoadStats(
            load_date,
            bronze_rows=bronze_count,
            silver_rows=silver_count,
            gold_rows=silver_count,
        )
        level = logging.INFO if bronze_count else logging.WARNING
        _log.log(
            level,
            "%s of %s: %d landed, %d cleaned, %d loaded",
            table.name,
            *astuple(stats)
        )
        return stats

    def _unchanged(
        self, table: Table, gold_counts: Mapping[str, int]
    ) -> TableLoadStats:
        return TableLoadStats(None, None, None, gold_rows=gold_counts[table.name])


def load_run_dates(
    source: Source, lake: Lake, warehouse: FileWarehouse, run_dates: Iterable[date]
) -> DataFrame:
    """Run the daily load for each date in order, continuing when source dumps are missing.

    Returns one row per `run_date` and `table_name`. `status` is `loaded` or `missing`, and
    `served_load_date`, `gold_rows` and `key_violations` describe the table after that run. A run is
    `accepted` if it has no missing dumps or key violations. Any other failure is re-raised.
    """
    rows = []
    for run_date in sorted(run_dates):
        try:
            report = DailyLoad(source, lake, warehouse, run_date).run()
        except IncompleteRunError as exc:
            if not all(
                isinstance(error, MissingDumpError) for error in exc.errors.values()
            ):
                raise
            report = exc.report
        stats_by_table = {stats.table_name: stats for stats in report.collect()}
        for table in ALL_TABLES:
            stats, served_date = (
                stats_by_table[table.name],
                warehouse.stored(table).load_date(),
            )
            status = "loaded" if stats.load_date else "missing"
            audit_result = stats.gold_rows, stats.key_violations, stats.accepted
            rows.append((run_date, table.name, status, served_date, *audit_result))
    return create_literal_df(lake.spark, rows, _CATCH_UP_COLUMNS)


def daily_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the full daily load from a directory of dumps into a Parquet warehouse.

    Returns one row per source with its `load_date`, per-stage counts (`bronze_rows`, `silver_rows`,
    `gold_rows`), `key_violations` and `accepted`, which is true only if no table has violations.
    See `DailyLoad` for `run_date`, `resume` and failure handling.
    """
    source = DumpFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)
    warehouse = FileWarehouse(spark, warehouse_dir)
    return DailyLoad(source, lake, warehouse, run_date, resume).run()
