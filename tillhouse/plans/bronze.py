"""Bronze ingestion: land raw source data unchanged in date-partitioned files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions import json_text
from tillhouse.functions.dates import day
from tillhouse.operators.frames import repartition_small_input, union_all
from tillhouse.operators.responses import classify_responses
from tillhouse.schema import OOS, SHOP_TABLES, Table
from tillhouse.sources.dumps import Dump, DumpFolder
from tillhouse.sources.layers import Lake

_log = logging.getLogger(__name__)


def land_dump(lake: Lake, table: Table, dump: Dump) -> int:
    """Write a dump to Bronze and return its row count, or its record count for API responses."""
    if table is OOS:
        return _land_daily_responses(lake, dump)
    # Count rows during the write to avoid reading a source database twice.
    observation = Observation()
    observed_df = dump.rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    lake.bronze(table).replace_date(dump.load_date, observed_df)
    return observation.get["rows"]


def land_responses(
    lake: Lake, responses: DataFrame, load_dates: Sequence[date | None]
) -> None:
    """Write the valid JSON response bodies for the given dates to Bronze, one per line."""
    body = F.col("body")
    # A filter would be pushed down below `repartition_small_input` and run on only a few cores.
    line = F.explode(
        F.when(json_text.is_valid_json(body), F.array(json_text.minify_json(body)))
    )
    lines = repartition_small_input(responses, "response_id").select(
        line.alias("body"), "load_date"
    )
    lake.bronze(OOS).replace_partitions(load_dates, lines)


def to_common_schema(table: Table, load_date: date | None, df: DataFrame) -> DataFrame:
    """Project `df` onto the schema shared by all shop tables.

    The output has `table_name`, `load_date` and the declared columns as strings named `c1`, `c2`
    and so on, padded with nulls to the column count of the widest table.
    """
    max_cols = max(len(shop_table.columns) for shop_table in SHOP_TABLES)
    padded_cols = [
        *map(F.col, table.columns),
        *[F.lit(None)] * (max_cols - len(table.columns)),
    ]
    string_cols = [
        column.cast("string").alias(f"c{i}") for i, column in enumerate(padded_cols, 1)
    ]
    return df.select(
        F.lit(table.name).alias("table_name"),
        day(load_date).alias("load_date"),
        *string_cols,
    )


def db_to_bronze(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the eight shop tables into Bronze as CSV and return the written rows.

    Bronze holds the raw data from which any later stage can be rebuilt, so ingestion is lossless,
    except that CSV cannot distinguish empty strings from null. If `run_date` is omitted, each
    table's latest dump is used.

    Returns the rows read back from the Bronze files, in the schema of `to_common_schema`.
    """
    source = DumpFolder(spark, source_dir)
    lake = Lake(spark, lake_dir)

    def land_table(table: Table) -> DataFrame:
        dump = source.dump(table, run_date)
        land_dump(lake, table, dump)
        return to_common_schema(
            table, dump.load_date, lake.bronze(table).read_date(dump.load_date)
        )

    return union_all(
        for_each_table(spark, SHOP_TABLES, land_table).results_or_raise().values()
    )


def api_to_bronze(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the out-of-stock responses for all dates into Bronze and classify each one.

    Valid JSON, including error objects, is written to its date partition. Invalid JSON would
    corrupt the output file, so it is reported but not written.

    Returns one row per `response_id` with its `load_date`, its `status` (see `classify_responses`)
    and its `records` count.
    """
    source = DumpFolder(spark, source_dir)
    land_responses(Lake(spark, lake_dir), source.all_dumps(OOS), source.load_dates(OOS))
    return classify_responses(source.all_dumps(OOS))


def _land_daily_responses(lake: Lake, dump: Dump) -> int:
    responses = dump.rows.withColumn("load_date", day(dump.load_date))
    land_responses(lake, responses, [dump.load_date])
    status_counts = (
        classify_responses(responses)
        .groupBy("status")
        .agg(F.count("*").alias("responses"), F.sum("records").alias("records"))
        .collect()
    )
    if no_data_counts := {
        row.status: row.responses for row in status_counts if row.status != "data"
    }:
        _log.warning(
            "out-of-stock responses of %s without records: %s",
            dump.load_date,
            no_data_counts,
        )
    return sum(row.records for row in status_counts)
