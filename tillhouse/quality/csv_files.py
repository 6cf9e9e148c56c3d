"""Validate raw CSV files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.operators.frames import repartition_small_input
from tillhouse.schema import SHOP_TABLES
from tillhouse.sources.dumps import DumpFolder


def check_csv_files(files_df: DataFrame) -> DataFrame:
    """Return each file's validation status, record count, and missing and extra header columns.

    The status is the first match among `unknown_table`, `empty`, `malformed` (invalid quoting,
    a duplicate header name or a record with the wrong field count), `missing_column` and `ok`.
    """
    columns_by_table = F.map_from_arrays(
        F.lit([table.name for table in SHOP_TABLES]),
        F.lit([list(table.columns) for table in SHOP_TABLES]),
    )
    content = F.col("content")
    text = csv_text.ensure_trailing_newline(content)
    parsed_df = files_df.withColumns(
        {
            "required": F.try_element_at(columns_by_table, "table_name"),
            "header": csv_text.split_fields(csv_text.extract_header(content)),
            "outline": F.when(
                csv_text.is_well_quoted(text), csv_text.extract_delimiters(text)
            ),
        }
    )

    column_count = F.size("header")
    expected_delimiters = F.concat(F.repeat(F.lit(","), column_count - 1), F.lit("\n"))
    is_well_formed = (F.replace("outline", expected_delimiters) == "") & (
        F.size(F.array_distinct("header")) == column_count
    )
    missing = F.array_except("required", "header")
    extra = F.array_except("header", "required")
    status = (
        F.when(F.isnull("required"), "unknown_table")
        .when(content.isNull() | (content == ""), "empty")
        .when(F.isnull("outline") | ~is_well_formed, "malformed")
        .when(F.size(missing) > 0, "missing_column")
        .otherwise("ok")
    )

    record_count = (F.octet_length("outline") / column_count).cast("bigint") - 1
    has_header = F.col("status").isin("ok", "missing_column")
    return parsed_df.withColumn("status", status).select(
        "file_id",
        "load_date",
        "table_name",
        "status",
        F.when(F.col("status") == "ok", record_count).alias("records"),
        F.when(has_header, F.array_join(F.sort_array(missing), ",")).alias(
            "missing_columns"
        ),
        F.when(has_header, F.array_join(F.sort_array(extra), ",")).alias(
            "extra_columns"
        ),
    )


def csv_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every archived CSV file for invalid quoting, field count mismatches and schema drift.

    Returns one row per `file_id` with its `status` (see `check_csv_files`), the `records` count
    for valid files, and `missing_columns` and `extra_columns` where the header is readable.
    """
    return check_csv_files(
        repartition_small_input(DumpFolder(spark, source_dir).csv_files(), "file_id")
    )
