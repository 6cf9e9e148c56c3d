"""Silver layer: clean bronze dumps into Parquet snapshots partitioned by run date."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import TableResults, for_each_table
from tillhouse.functions.dates import date_array
from tillhouse.functions.measures import total
from tillhouse.operators.cleaning import (
    cast_to_strings,
    clean_and_cluster,
    empty_as_null,
)
from tillhouse.operators.frames import union_all
from tillhouse.plans.bronze import land_dump, land_responses, to_common_schema
from tillhouse.schema import OOS, SHOP_TABLES, Table
from tillhouse.sources.dumps import Dump, DumpFolder, Source
from tillhouse.sources.layers import Lake


@dataclass(frozen=True)
class SnapshotResult:
    """A committed snapshot's load date and row count, and whether this call wrote it."""

    load_date: date | None
    rows: int
    is_new: bool


def write_snapshot(lake: Lake, table: Table, dump: Dump) -> None:
    """Overwrite one run date's snapshot with the cleaned dump, even if it is empty."""
    cleaned_df = clean_and_cluster(dump.rows, table)
    lake.silver(table).replace_date(dump.load_date, cast_to_strings(cleaned_df, table))


def clean_landing(lake: Lake, table: Table, load_date: date | None) -> int:
    """Rebuild one run date's snapshot from its bronze files and return the row count."""
    bronze = lake.bronze(table)
    observation = Observation()
    bronze_write_id = bronze.write_id(load_date)
    cleaned_df = clean_and_cluster(bronze.read_date(load_date), table)
    observed_df = cleaned_df.observe(observation, F.count(F.lit(1)).alias("rows"))
    lake.silver(table).replace_date(load_date, observed_df, bronze_write_id)
    return observation.get["rows"]


def is_snapshot_current(lake: Lake, table: Table, load_date: date | None) -> bool:
    """Return whether a run date has a snapshot built from its current bronze write."""
    bronze_write_id = lake.bronze(table).write_id(load_date)
    return (
        bronze_write_id is not None
        and lake.silver(table).label(load_date) == bronze_write_id
    )


def write_snapshots(
    lake: Lake, table: Table, dumps_df: DataFrame, load_dates: Sequence[date]
) -> None:
    """Overwrite the snapshots of multiple run dates in one pass, cleaning each independently."""
    cleaned_df = clean_and_cluster(dumps_df, table)
    lake.silver(table).replace_partitions(
        load_dates, cast_to_strings(cleaned_df, table)
    )


def write_missing_snapshots(
    source: Source, lake: Lake, run_date: date | None = None
) -> TableResults[SnapshotResult]:
    """Write any of a run's eight snapshots missing from the lake, directly from the dumps.

    Progress is read only from storage, so this can start a new run or resume an interrupted one. A
    partially written snapshot has no commit marker and is treated as missing.
    """

    def ensure_snapshot(table: Table) -> SnapshotResult:
        dump = source.dump(table, run_date)
        silver = lake.silver(table)
        if is_new := dump.load_date not in silver.dates():
            write_snapshot(lake, table, dump)
        return SnapshotResult(
            dump.load_date, silver.read_date(dump.load_date).count(), is_new
        )

    return for_each_table(lake.spark, SHOP_TABLES, ensure_snapshot)


def count_snapshot_rows(lake: Lake, table: Table) -> Counter[date]:
    """Return the number of readable silver rows for each run date."""
    counts_df = lake.silver(table).read().groupBy("load_date").count()
    return Counter(dict(map(tuple, counts_df.collect())))


def db_to_silver(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest and clean the eight shop tables, and return the contents of their snapshots.

    Each bronze table is read back using its header and passed through `clean`. A rerun overwrites
    only the snapshots for its own date, and a failure in one table does not block the others.

    Returns one row per snapshot row, in the schema produced by `to_common_schema`.
    """
    source = DumpFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)

    def clean_table(table: Table) -> DataFrame:
        dump = source.dump(table, run_date)
        land_dump(lake, table, dump)
        clean_landing(lake, table, dump.load_date)
        return to_common_schema(
            table, dump.load_date, lake.silver(table).read_date(dump.load_date)
        )

    return union_all(
        for_each_table(spark, SHOP_TABLES, clean_table).results_or_raise().values()
    )


def api_to_silver(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the out-of-stock API responses and write a deduplicated snapshot per run date.

    Retries and overlapping pages produce duplicates, which are removed within each run date. Values
    remain the raw strings from the API, and a date with no records gets an empty snapshot.

    Returns the distinct rows of `load_date`, `product_id` and `date`.
    """
    source = DumpFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)
    load_dates = source.load_dates(OOS)
    land_responses(lake, source.all_dumps(OOS), load_dates)
    write_snapshots(lake, OOS, lake.bronze(OOS).read_partitions(load_dates), load_dates)
    return (
        lake.silver(OOS).read_partitions(load_dates).select("load_date", *OOS.columns)
    )


def backfill_run_dates(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the snapshots for every run date and count the rows read, dropped and written.

    Use this after an outage or a change to the cleaning rules. Each table is processed in one
    pass, with each date cleaned independently.

    Returns one row per `load_date` and `table_name`, where `bronze_rows` is the sum of
    `duplicate_rows`, `null_rows` (null in the required column) and `silver_rows`. The `status` is
    `missing` if a table has no data for a date on which another table does, otherwise `loaded`.
    """
    source = DumpFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)

    def backfill_table(table: Table) -> DataFrame:
        dumps_df = source.all_dumps(table)
        load_dates = source.load_dates(table)
        write_snapshots(lake, table, dumps_df, load_dates)
        return _row_counts(
            table, dumps_df, lake.silver(table).read_partitions(load_dates)
        )

    count_dfs = (
        for_each_table(spark, SHOP_TABLES, backfill_table).results_or_raise().values()
    )
    run_dates = sorted(
        {load_date for table in SHOP_TABLES for load_date in source.load_dates(table)}
    )
    expected_df = (
        spark.range(1)
        .select(F.explode(date_array(run_dates)).alias("load_date"))
        .withColumn(
            "table_name", F.explode(F.lit([table.name for table in SHOP_TABLES]))
        )
    )
    bronze_count, null_count, silver_count = map(
        total, ("bronze_rows", "null_rows", "silver_rows")
    )
    return (
        union_all([expected_df, *count_dfs])
        .groupBy("load_date", "table_name")
        .agg(
            F.when(bronze_count > 0, "loaded").otherwise("missing").alias("status"),
            bronze_count.alias("bronze_rows"),
            (bronze_count - null_count - silver_count).alias("duplicate_rows"),
            null_count.alias("null_rows"),
            silver_count.alias("silver_rows"),
        )
    )


def _row_counts(
    table: Table, dumps_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Count bronze, silver and null rows per run date.

    The caller derives the duplicate count by subtraction, which avoids shuffling the dumps again.
    """
    stage_dfs = {"bronze_rows": dumps_df, "silver_rows": snapshots_df}
    if table.required:
        stage_dfs["null_rows"] = (
            empty_as_null(dumps_df).filter(F.isnull(table.required)).distinct()
        )
    counts_df = union_all(
        df.groupBy("load_date").agg(F.count("*").alias(name))
        for name, df in stage_dfs.items()
    )
    return counts_df.withColumn("table_name", F.lit(table.name))
