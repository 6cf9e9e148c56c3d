"""The storage layers: Bronze (raw), Silver (cleaned strings) and the typed warehouse."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.json_text import RECORD_SCHEMA, records
from tillhouse.schema import OOS, Table
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import DatedTable, StoredTable

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_CSV_FILE = 1_000_000

_DATED_RECORD_SCHEMA = f"{RECORD_SCHEMA}, load_date date"


class CsvLanding(DatedTable):
    """A CSV landing table in database export format: a header row and quotes escaped by doubling."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(
            path,
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _load(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        # Use the header to match columns by name; an explicit schema would match by position.
        return reader.csv(
            paths,
            header=True,
            escape='"',
            # The default is U+0000, which the parser would then drop from quoted fields.
            charToEscapeQuoteEscaping='"',
            multiLine=True,
            enforceSchema=False,
        )


class CompressedCsvLanding(CsvLanding):
    """A `CsvLanding` that writes gzip files. Both classes read compressed and uncompressed CSV."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        gzip_writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
        super()._save(gzip_writer, path)


class JsonLanding(DatedTable):
    """A landing table of JSON response bodies, one per line, parsed into records on read."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.text(path)

    def _load(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        responses_df = reader.text(paths)
        # Partition discovery finds no partition column when the folders are empty.
        load_date = (
            F.col("load_date") if "load_date" in responses_df.columns else F.lit(None)
        )
        exploded_records = F.inline(records(F.col("value")))
        return responses_df.select(
            exploded_records, load_date.cast("date").alias("load_date")
        )


class Lake:
    """Date-partitioned Bronze and Silver snapshots under `root`, by default a new scratch folder.

    Args:
        compress_csv: write Bronze with gzip, which is worthwhile when storing many full dumps.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, compress_csv: bool = False
    ):
        self.spark = spark
        self.root = root or scratch_folder(spark, "lake")
        self._csv_landing = CompressedCsvLanding if compress_csv else CsvLanding

    def bronze(self, table: Table) -> DatedTable:
        """Return the Bronze table of a source's raw rows."""
        name = f"bronze/{table.name}"
        if table is OOS:
            return JsonLanding.named(self.spark, self.root, name, _DATED_RECORD_SCHEMA)
        return self._csv_landing.named(self.spark, self.root, name)

    def silver(self, table: Table) -> DatedTable:
        """Return the Silver table of a source's cleaned rows, still typed as strings."""
        schema_ddl = (
            "".join(f"{name} string, " for name in table.columns) + "load_date date"
        )
        return DatedTable.named(
            self.spark, self.root, f"silver/{table.name}", schema_ddl
        )


class Warehouse(Protocol):
    """Storage interface for the nine tables of the star schema."""

    def replace(self, table: Table, df: DataFrame, load_date: date | None) -> None:
        """Overwrite a table atomically, leaving it unchanged on failure."""

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows."""

    def holds(self, table: Table) -> bool:
        """Return whether a table has ever been loaded."""


class FileWarehouse:
    """The star schema stored as Parquet tables under `root`, by default a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "warehouse")

    def stored(self, table: Table) -> StoredTable:
        """Return the `StoredTable` backing a warehouse table."""
        return StoredTable.named(self.spark, self.root, table.warehouse_name)

    def replace(self, table: Table, df: DataFrame, load_date: date | None) -> None:
        """Overwrite a table atomically and record its load date."""
        self.stored(table).replace(df, load_date)

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows."""
        return self.stored(table).read()

    def holds(self, table: Table) -> bool:
        """Return whether a table has ever been loaded."""
        return bool(self.stored(table).finished())
