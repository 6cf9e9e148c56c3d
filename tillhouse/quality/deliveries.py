"""Source data quality checks: column profiles, drift, cast failures and missing feed days."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions.casts import parse
from tillhouse.functions.dates import map_date
from tillhouse.functions.measures import total
from tillhouse.operators.changes import compare_with_previous
from tillhouse.operators.cleaning import clean, empty_as_null
from tillhouse.operators.frames import union_all
from tillhouse.operators.responses import classify_responses, explode_response_records
from tillhouse.schema import OOS, ORDERS, SHOP_TABLES, Table
from tillhouse.sources.dumps import DumpFolder


def count_values(dumps: DataFrame, table: Table) -> DataFrame:
    """Count the `rows` with each distinct `value`, per dump and column.

    Ids are grouped as numbers, so only the distinct ones are cast to strings.
    """
    types = {name: data_type for name, data_type in dumps.dtypes if name != "load_date"}
    stack_args = ", ".join(
        (
            f"{position}, `{name}`, CAST(NULL AS string)"
            if data_type == "bigint"
            else f"{position}, CAST(NULL AS bigint), CAST(`{name}` AS string)"
        )
        for position, (name, data_type) in enumerate(types.items())
    )
    return (
        dumps.selectExpr(
            "load_date", f"stack({len(types)}, {stack_args}) AS (position, id, text)"
        )
        .groupBy("load_date", "position", "id", "text")
        .agg(F.count("*").alias("rows"))
        .select(
            F.lit(table.name).alias("table_name"),
            "load_date",
            F.get(F.lit(list(types)), "position").alias("column_name"),
            F.coalesce(F.col("id").cast("string"), "text").alias("value"),
            "rows",
        )
    )


def profile_values(value_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_values` to one row per table, dump and column."""
    value = F.col("value")
    rows = F.col("rows")
    trimmed = F.trim("value")
    return value_counts.groupBy("table_name", "load_date", "column_name").agg(
        F.sum(rows).alias("row_count"),
        total(F.when(value.isNull(), rows)).alias("null_count"),
        total(F.when(trimmed == "", rows)).alias("blank_count"),
        total(F.when((trimmed != "") & (trimmed != value), rows)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def measure_drift(
    dumps: DataFrame, table: Table, load_dates: Sequence[date]
) -> DataFrame:
    """Count each dump's distinct rows that are unchanged, added or removed since the prior dump."""
    in_old, in_new = F.col("in_old"), F.col("in_new")
    previous_load_date = map_date("load_date", dict(zip(load_dates[1:], load_dates)))
    return (
        compare_with_previous(empty_as_null(dumps), load_dates)
        .groupBy(F.lit(table.name).alias("table_name"), "load_date")
        .agg(
            previous_load_date.alias("previous_load_date"),
            F.count_if(in_old & in_new).alias("kept_rows"),
            F.count_if(~in_old).alias("added_rows"),
            F.count_if(~in_new).alias("removed_rows"),
            (F.count_if(in_old != in_new) / F.count("*")).alias("change_share"),
        )
    )


def find_cast_losses(snapshots: DataFrame, table: Table) -> DataFrame:
    """Count the strings in cleaned snapshots that would be cast to null, per load date."""
    source_types = dict(snapshots.dtypes)
    cast_fails = {
        name: F.isnotnull(name) & parse(F.col(name), data_type).isNull()
        for name, data_type in table.columns.items()
        if source_types[name] != data_type
    }
    invalid_values = [
        F.when(fails, F.col(name)).alias(name) for name, fails in cast_fails.items()
    ]
    return (
        # Spark pushes this filter below the cleaning step, so only invalid rows are shuffled.
        snapshots.filter(reduce(or_, cast_fails.values()))
        .unpivot("load_date", invalid_values, "column_name", "raw_value")
        .filter(F.isnotnull("raw_value"))
        .groupBy(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "load_date",
            "raw_value",
        )
        .agg(F.count("*").alias("row_count"))
    )


def daily_feed_status(responses: DataFrame) -> DataFrame:
    """Return the feed status for each day from the first to the last classified response."""
    daily_counts = responses.groupBy("load_date").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("status").isin("message", "invalid")).alias("bad_responses"),
        F.sum("records").alias("records"),
    )
    date_range = responses.agg(
        F.sequence(F.min("load_date"), F.max("load_date")).alias("days")
    )
    status = (
        F.when(F.col("responses") == 0, "missing")
        .when(F.col("records") == 0, "no_data")
        .otherwise("ok")
    )
    calendar = date_range.select(F.explode("days").alias("load_date"))
    return (
        calendar.join(daily_counts, "load_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each column of each raw dump: nulls, blanks, padding, cardinality and max length.

    Comparing profiles across dumps shows when a source's data changed. No cleaning is applied,
    and ids are profiled as decimal strings.

    Returns one row per `table_name`, `load_date` and `column_name` with `row_count`, `null_count`,
    `blank_count` (empty or only spaces), `padded_count`, the exact `distinct_count` and
    `max_length`.
    """
    source = DumpFolder(spark, source_dir)
    value_counts = for_each_table(
        spark, SHOP_TABLES, lambda table: count_values(source.all_dumps(table), table)
    )
    return profile_values(union_all(value_counts.results_or_raise().values()))


def dump_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each table's drift between consecutive dumps to detect truncated extracts.

    Dumps are compared as sets of raw rows, so an updated row counts as both removed and added.

    Returns one row per `table_name` and `load_date`, excluding each table's first dump, with
    `previous_load_date`, `kept_rows`, `added_rows`, `removed_rows` and `change_share`, computed
    as (added + removed) / (kept + added + removed).
    """
    source = DumpFolder(spark, source_dir)

    def get_drift(table: Table) -> DataFrame:
        return measure_drift(source.all_dumps(table), table, source.load_dates(table))

    return union_all(
        for_each_table(spark, SHOP_TABLES, get_drift).results_or_raise().values()
    )


def cast_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which raw values the load silently casts to null, and how often.

    Frequent values show which rule or source is worth fixing. Both fact tables are checked,
    using the cleaned rows of all run dates.

    Returns one row per `table_name`, `column_name`, `load_date` and exact `raw_value`, with its
    `row_count`.
    """
    source = DumpFolder(spark, source_dir)
    dumps = {
        ORDERS: source.all_dumps(ORDERS),
        OOS: explode_response_records(source.all_dumps(OOS)),
    }
    return union_all(
        find_cast_losses(clean(df, table), table) for table, df in dumps.items()
    )


def oos_day_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the days on which the out-of-stock service returned no data or did not respond.

    In the warehouse, these days are indistinguishable from days with no stock-outs.

    Returns one row per calendar day (`load_date`) with its `responses`, `bad_responses` (errors
    and malformed bodies), `records`, and a `status` of `ok`, `no_data` or `missing`.
    """
    return daily_feed_status(
        classify_responses(DumpFolder(spark, source_dir).all_dumps(OOS))
    )
