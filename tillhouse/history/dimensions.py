"""An audit trail of master data changes that the daily dimension overwrite would otherwise lose."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.operators.changes import compare_with_previous
from tillhouse.operators.cleaning import cast_to_strings, conform
from tillhouse.operators.frames import union_all
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.schema import DIMENSIONS, Table
from tillhouse.sources.dumps import DumpFolder


def diff_dumps(
    dumps_df: DataFrame, table: Table, load_dates: Sequence[date]
) -> DataFrame:
    """Diff consecutive dumps and unpivot changed rows to strings flagged `in_old` or `in_new`."""
    deduplicated_df = deduplicate_by_key(
        conform(dumps_df, table, keep_copies=True), table, ["load_date"]
    )
    compared_df = compare_with_previous(
        deduplicated_df.select(*table.columns, "load_date"), load_dates
    )
    changed_df = compared_df.filter(F.col("in_old") != F.col("in_new")).withColumns(
        {"table_name": F.lit(table.name), "key_value": F.col(table.primary_key)}
    )
    id_columns = ["table_name", "load_date", "key_value", "in_old", "in_new"]
    return cast_to_strings(changed_df, table).unpivot(
        id_columns, table.attributes, "column_name", "value"
    )


def pair_old_and_new_values(diff_df: DataFrame) -> DataFrame:
    """Pair each column's old and new values from `diff_dumps`, dropping unchanged columns."""
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_type = (
        F.when(~F.bool_or(in_old), "insert")
        .when(~F.bool_or(in_new), "delete")
        .otherwise("update")
    )
    is_unchanged = (F.col("change_type") == "update") & F.equal_null(
        "old_value", "new_value"
    )
    return (
        diff_df.groupBy("table_name", "load_date", "key_value", "column_name")
        .agg(
            change_type.alias("change_type"),
            F.max(F.when(in_old, F.col("value"))).alias("old_value"),
            F.max(F.when(in_new, F.col("value"))).alias("new_value"),
        )
        .filter(~is_unchanged)
    )


def dimension_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a column-level change feed for the seven dimensions from consecutive dumps.

    Use it to trace changes in a report, e.g. to a recategorized product, a client who changed area
    or a deleted store. Dumps are cleaned and deduplicated by primary key before comparison.

    Returns one row per `table_name`, `load_date`, `key_value` and `column_name`, with
    `change_type` and the `old_value` and `new_value` as strings. Inserts and deletes include all
    attribute columns; updates include only those that changed.
    """
    source = DumpFolder(spark, source_dir)

    def diff_table(table: Table) -> DataFrame:
        return diff_dumps(source.all_dumps(table), table, source.load_dates(table))

    diffs_by_table = for_each_table(spark, DIMENSIONS, diff_table).results_or_raise()
    return pair_old_and_new_values(union_all(diffs_by_table.values()))
