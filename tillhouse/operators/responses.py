"""Parse out-of-stock API responses into records and stock-out reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_text
from tillhouse.operators.cleaning import cast_to_warehouse_types
from tillhouse.operators.frames import prevent_filter_pushdown, repartition_small_input
from tillhouse.schema import OOS


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with its `status` and its `records` count.

    The status is `data`, `empty` (an empty array), `message` (other valid JSON, such as an
    error object) or `invalid`.
    """
    body = F.col("body")
    status = (
        F.when(F.col("records") > 0, "data")
        .when(json_text.is_empty_array(body), "empty")
        .when(json_text.is_valid_json(body), "message")
        .otherwise("invalid")
    )
    return (
        repartition_small_input(responses, "response_id")
        .withColumn("records", F.size(json_text.records(body)).cast("bigint"))
        .select("response_id", "load_date", status.alias("status"), "records")
    )


def explode_response_records(responses: DataFrame) -> DataFrame:
    """Return one row of strings per record, keeping duplicates and `load_date` if present."""
    date_cols = [name for name in responses.columns if name == "load_date"]
    records = F.inline(json_text.records(F.col("body")))
    return repartition_small_input(responses, "response_id").select(*date_cols, records)


def stock_out_reports(responses: DataFrame) -> DataFrame:
    """Return typed records with a non-null product and date, keeping duplicates."""
    records = prevent_filter_pushdown(
        cast_to_warehouse_types(explode_response_records(responses), OOS), *OOS.columns
    )
    return records.dropna(subset=list(OOS.columns))
