"""Streaming ingestion and alerting for out-of-stock responses."""

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_text import is_valid_json
from tillhouse.operators.joins import lookup
from tillhouse.operators.responses import stock_out_reports
from tillhouse.schema import OOS
from tillhouse.sources.scratch import scratch_folder
from tillhouse.streaming.batch_table import monthly_table, with_month
from tillhouse.streaming.running import catch_up, read_stream

ALERT_AFTER_DAYS = 3


class StockOutSink:
    """Appends stock-outs, deduplicated by product and date, and quarantines malformed JSON."""

    def __init__(self, spark: SparkSession, root: str):
        self._stock_outs = monthly_table(
            spark, root, "stock_outs", "product_id", "date date"
        )
        self.quarantine = monthly_table(
            spark, root, "quarantine", "response_id", "load_date date, body string"
        )

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        reports = stock_out_reports(responses).drop("load_date")
        self._stock_outs.append_unseen(with_month(reports, "date"), batch_id)
        malformed = responses.filter(~is_valid_json(F.col("body")))
        self.quarantine.append(with_month(malformed, "load_date"), batch_id)

    def read(self) -> DataFrame:
        """Return the distinct stock-outs reported so far."""
        return self._stock_outs.read().drop("month")


class AlertSink:
    """Writes an alert as soon as every day in a stock-out streak has been reported.

    If an earlier load arrives late, the alert is written again with the earlier `known_on`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._reports = monthly_table(
            spark, root, "reports", "product_id", "date date, load_date date"
        )
        self._alerts = monthly_table(
            spark, root, "alerts", "product_id", "alert_date date, known_on date"
        )

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        self._reports.append_unseen(
            with_month(stock_out_reports(responses), "date"), batch_id
        )
        offsets = F.explode(
            F.sequence(F.lit(1 - ALERT_AFTER_DAYS), F.lit(ALERT_AFTER_DAYS - 1))
        )
        days = self._reports.read_batch(batch_id).select("date").distinct()
        affected = days.withColumn("step", offsets).select(
            F.date_add("date", "step").alias("date")
        )
        reports = self._reports.read_partitions(
            _nearby_months(self._reports.batch_dates(batch_id))
        )
        alerts = find_alerts(lookup(reports, affected.distinct(), "date", "left_semi"))
        self._alerts.append_unseen(with_month(alerts, "alert_date"), batch_id)

    def read(self) -> DataFrame:
        """Return one alert per product and date, with its earliest `known_on`."""
        alerts = self._alerts.read().groupBy("product_id", "alert_date")
        return alerts.agg(F.min("known_on").alias("known_on"))


def find_alerts(reports: DataFrame) -> DataFrame:
    """Return each stock-out streak's end date and the load date when it was fully reported."""
    streak_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("alert_date"))
        .rangeBetween(1 - ALERT_AFTER_DAYS, 0)
    )
    is_complete = F.count("*").over(streak_window) == ALERT_AFTER_DAYS
    return (
        reports.groupBy("product_id", F.col("date").alias("alert_date"))
        .agg(F.min("load_date").alias("known_on"))
        .withColumn(
            "known_on", F.when(is_complete, F.max("known_on").over(streak_window))
        )
        .dropna()
    )


def stream_oos_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each reported product and date exactly once, and quarantine malformed responses.

    Retries and differently formatted reports of the same stock-out are deduplicated, and no
    response body can cause the stream to fail.

    Returns the distinct typed rows of `product_id` and `date`.
    """
    root = target_dir or scratch_folder(spark, "stock_out_stream")
    sink = StockOutSink(spark, root)
    catch_up(read_stream(spark, source_dir, OOS, files_per_batch), sink, root)
    return sink.read()


def stream_oos_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert for each day on which a product has been out of stock three days in a row.

    Returns one row per `product_id` and `alert_date`, with `known_on`, the earliest load date by
    which all three days had been reported.
    """
    root = target_dir or scratch_folder(spark, "alert_stream")
    sink = AlertSink(spark, root)
    catch_up(read_stream(spark, source_dir, OOS, files_per_batch), sink, root)
    return sink.read()


def _nearby_months(months: list[date]) -> list[date]:
    indices = {
        12 * month.year + month.month - 1 + step
        for month in months
        for step in (-1, 0, 1)
    }
    return [
        date(i // 12, i % 12 + 1, 1) for i in indices if MINYEAR <= i // 12 <= MAXYEAR
    ]
