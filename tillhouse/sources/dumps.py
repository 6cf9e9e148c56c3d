"""Readers for the raw inputs: full shop table dumps and out-of-stock responses, by run date."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.operators.frames import distinct_dates
from tillhouse.schema import OOS, Table
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import date_of


class MissingDumpError(LookupError):
    """Raised when a source has no dump for the requested run date."""


@dataclass(frozen=True)
class Dump:
    """One source's data for one run date. `load_date` is None if the source has no dumps."""

    load_date: date | None
    rows: DataFrame


class Source(Protocol):
    """Interface for providing dumps to the daily load."""

    def dump(self, table: Table, run_date: date | None = None) -> Dump:
        """Return the dump for `run_date`, defaulting to the latest."""


class DumpFolder:
    """A folder with one Parquet table per source, each with a `load_date` column.

    The tables are `shop_<name>.parquet`, `oos_responses.parquet` and `landed_csv.parquet`.
    Each may be a file or a folder. Large tables should be partitioned by `load_date`, so dates
    can be listed from the partition paths and reading one dump scans only its own files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._rows: dict[Table, DataFrame] = {}
        self._load_dates: dict[Table, list[date]] = {}

    def all_dumps(self, table: Table) -> DataFrame:
        """Return the rows for all run dates (raw responses for the out-of-stock source)."""
        if table not in self._rows:
            self._rows[table] = self.spark.read.parquet(
                f"{self.root}/{file_name(table)}"
            )
        return self._rows[table]

    def load_dates(self, table: Table) -> list[date]:
        """Return the source's load dates in ascending order."""
        if table not in self._load_dates:
            dates = sorted(self._partitions(table))
            self._load_dates[table] = dates or distinct_dates(
                self.all_dumps(table), "load_date"
            )
        return self._load_dates[table]

    def deliveries(self, table: Table) -> dict[date, int]:
        """Return the row count per run date, used to detect late-arriving data."""
        counts = dict(
            sorted(self.all_dumps(table).groupBy("load_date").count().collect())
        )
        counts = dict.fromkeys(self._partitions(table), 0) | counts
        self._load_dates[table] = sorted(counts)
        return counts

    def earliest_date(self, table: Table) -> date | None:
        """Return the source's earliest load date."""
        return min(self.load_dates(table), default=None)

    def latest_date(self, table: Table) -> date | None:
        """Return the source's latest load date."""
        return max(self.load_dates(table), default=None)

    def dump(self, table: Table, run_date: date | None = None) -> Dump:
        """Return the dump for `run_date`, defaulting to the latest.

        A dump with its own partition is read with that partition's schema, so schema drift
        (added or dropped columns) is visible. Otherwise the date filter is pushed down to the
        scan as a literal, and the row groups of other dumps are skipped.
        """
        load_date = run_date or self.latest_date(table)
        if partition_path := self._partitions(table).get(load_date):
            return Dump(
                load_date, self.spark.read.parquet(partition_path).drop("load_date")
            )
        df = self.all_dumps(table).filter(F.col("load_date") == day(load_date))
        if (
            run_date
            and run_date not in self._load_dates.get(table, [])
            and df.isEmpty()
        ):
            raise MissingDumpError(f"{table.name} has no dump of {run_date}")
        return Dump(load_date, df.drop("load_date"))

    def earliest_dump(self, table: Table) -> Dump:
        """Return the source's earliest dump."""
        return self.dump(table, self.earliest_date(table))

    def csv_files(self) -> DataFrame:
        """Read the archive of CSV files from older runs, one row per file."""
        return self.spark.read.parquet(f"{self.root}/landed_csv.parquet")

    def _partitions(self, table: Table) -> dict[date, str]:
        relative_paths = Folder(self.spark, self.root).glob(
            f"{file_name(table)}/load_date=*"
        )
        return {date_of(path): f"{self.root}/{path}" for path in relative_paths}


def file_name(table: Table) -> str:
    """Return the name of a source's Parquet table within a dump folder."""
    return "oos_responses.parquet" if table is OOS else f"shop_{table.name}.parquet"
