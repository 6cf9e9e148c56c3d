"""Reload historical dumps from their archived CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.operators.cleaning import conform
from tillhouse.operators.frames import (
    prevent_filter_pushdown,
    distinct_dates,
    repartition_small_input,
)
from tillhouse.operators.joins import lookup
from tillhouse.quality.csv_files import check_csv_files
from tillhouse.schema import CLIENTS, ORDERS, Table
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import DatedTable

_log = logging.getLogger(__name__)


def read_csv_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse valid CSV files into records, mapping fields to columns by each file's own header.

    Returns `load_date`, the given columns as strings (null if missing from a file) and
    `other_columns`: the names and non-empty values of all remaining columns, sorted by name.
    """
    text = csv_text.ensure_trailing_newline(F.col("content"))
    records_df = (
        files_df.withColumn(
            "header", csv_text.split_fields(csv_text.extract_header(F.col("content")))
        )
        .select(
            "load_date",
            "header",
            F.array([_header_index(F.lit(name)) for name in columns]).alias(
                "positions"
            ),
            F.sort_array(F.array_except("header", F.lit(list(columns)))).alias(
                "others"
            ),
            F.posexplode(csv_text.split_records(text)).alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("fields", csv_text.split_fields(F.col("record")))
    )
    other_entries = F.transform(
        "others",
        lambda name: F.struct(
            name, F.get("fields", _header_index(name)).alias("value")
        ),
    )
    return prevent_filter_pushdown(records_df, "fields").select(
        "load_date",
        *[
            F.get("fields", F.col("positions")[i]).alias(name)
            for i, name in enumerate(columns)
        ],
        F.filter(other_entries, lambda entry: entry.value != "").alias("other_columns"),
    )


def replay_csv_files(
    files_df: DataFrame,
    table: Table,
    target_dir: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write a typed snapshot per run date from one table's files, and return the snapshots.

    Files that fail `check_csv_files` are skipped; `<table>_file_checks` records each file's status.
    Undeclared columns pass through: `extra_columns` under their own names, and the rest in the
    `other_columns` map, which supports arbitrary header names.
    """
    spark = files_df.sparkSession
    files_df = files_df.filter(F.col("table_name") == table.name)
    load_dates = distinct_dates(files_df, "load_date")
    files_df = repartition_small_input(files_df, "file_id")

    def write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
        dated_table = DatedTable.named(spark, target_dir, table_name, df.schema.toDDL())
        dated_table.replace_partitions(load_dates, df)
        return dated_table.read_partitions(load_dates)

    checks_df = write_and_read_back(
        f"{table.name}_file_checks", check_csv_files(files_df)
    )
    invalid_df = checks_df.filter(F.col("status") != "ok")
    if invalid_count := invalid_df.count():
        _log.warning(
            "skipping %d faulty %s files; see %s", invalid_count, table.name, target_dir
        )
    valid_df = lookup(
        files_df,
        invalid_df.select("file_id"),
        "file_id",
        "left_anti",
        most_rows=invalid_count,
    )
    records_df = conform(
        read_csv_files(valid_df, [*table.columns, *extra_columns]), table
    )
    return write_and_read_back(
        table.name,
        records_df.withColumn("other_columns", F.map_from_entries("other_columns")),
    )


def csv_replay_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the archived order dumps, including the `till` column added in later dumps.

    These orders are no longer in the source database. The valid files of a run date form one dump,
    which is cleaned as strings and then cast like any other; see `replay_csv_files`.

    Returns one row per cleaned order line: `load_date`, the six order columns and `till`.
    """
    return _replay(spark, source_dir, target_dir, ORDERS, "till")


def csv_replay_clients(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the archived client dumps, including the `remark` column added in later dumps.

    Commas, quotes and line breaks within names are preserved; see `replay_csv_files`.

    Returns one row per cleaned record: `load_date`, the three client columns and `remark`.
    """
    return _replay(spark, source_dir, target_dir, CLIENTS, "remark")


def _replay(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    table: Table,
    extra_column: str,
) -> DataFrame:
    files_df = DumpFolder(spark, source_dir).csv_files()
    target_dir = target_dir or scratch_folder(spark, "replay")
    snapshots_df = replay_csv_files(files_df, table, target_dir, [extra_column])
    return snapshots_df.select("load_date", *table.columns, extra_column)


def _header_index(column_name: Column) -> Column:
    """Return the zero-based index of a column in the file's header, or -1 if it is missing."""
    return (
        F.call_function("array_position", F.col("header"), column_name).cast("int") - 1
    )
