"""Streaming jobs match batch results regardless of batching, input order and restarts."""

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    build_response_body,
    append_source_file,
    march,
    build_valid_tables,
    write_partitioned_sources,
)
from tillhouse import streaming
from tillhouse.plain_sql import build_query
from tillhouse.schema import ORDERS
from tillhouse.sources.files import Folder
from tillhouse.streaming import running
from tillhouse.streaming.batch_table import BatchTable
from tillhouse.streaming.products import IDS_PER_RANGE
from tillhouse.streaming.stock_outs import StockOutSink

STREAMED_TABLES = ("shop_orders", "shop_products", "oos_responses")


def stop_after_the_first_commit(patch):
    """Fail the stream after the sink commits its first write, before any remaining writes."""
    original_write_text = Folder.write_text

    def write_and_fail_on_commit(folder, path, text):
        original_write_text(folder, path, text)
        if path.startswith("_finished/"):
            raise InterruptedError("stopped")

    patch.setattr(Folder, "write_text", write_and_fail_on_commit)


def stop_after_the_whole_batch(patch):
    """Fail the stream after the sink finishes but before Spark commits the micro-batch."""
    original_start = running.start

    def start_with_failing_sink(stream, sink, root, **trigger_options):
        def write_batch_and_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError("stopped")

        return original_start(stream, write_batch_and_fail, root, **trigger_options)

    patch.setattr(running, "start", start_with_failing_sink)


@pytest.mark.parametrize("job", streaming.__all__)
def test_out_of_order_and_interrupted_stream_matches_batch(
    spark, awkward_shop, tmp_path, job
):
    tables = generate_edge_case_tables()
    source_dir = tmp_path / "inbox"
    append_source_file(source_dir, "shop_stores", tables["shop_stores"])
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(tables[name])

    def run_job():
        return getattr(streaming, job)(spark, str(source_dir), str(tmp_path / "target"))

    for chunk_index, inject_failure in enumerate(
        [stop_after_the_whole_batch, stop_after_the_first_commit, None]
    ):
        for name in STREAMED_TABLES:
            append_source_file(source_dir, name, tables[name][chunk_index::3])
        if inject_failure:
            with pytest.MonkeyPatch.context() as patch:
                inject_failure(patch)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    run_job()
    assert_matches_sql(run_job(), build_query(job), awkward_shop)


def test_deduplication_shuffles_only_matching_rows_and_compacts_old_batches(
    spark, tmp_path
):
    table = BatchTable.named(
        spark, str(tmp_path), "rows", "id bigint, day date", "day", "id"
    )
    stored_rows_shuffled = 0
    for batch_id in range(20):
        duplicates = spark.range(0, 1000 * batch_id, 500, numPartitions=1)
        ids = spark.range(
            1000 * batch_id, 1000 * batch_id + 1000, numPartitions=1
        ).union(duplicates)
        batch_df = ids.selectExpr("id", "DATE '2024-03-01' AS day")
        stored_rows_shuffled += table.possible_copies(batch_df).count()
        table.append_unseen(batch_df, batch_id)
    assert stored_rows_shuffled == sum(2 * batch_id for batch_id in range(20))
    assert len(table.current_folders()) == len(table.finished()) == 1 + 4
    for stored_df in (table.read(), spark.read.parquet(f"{tmp_path}/rows")):
        assert sorted(row.id for row in stored_df.collect()) == list(range(20_000))


def test_removes_duplicates_with_broadcasts_disabled(
    spark_without_broadcasts, tmp_path
):
    for _ in range(2):
        append_source_file(
            tmp_path, "shop_orders", build_valid_tables(2)["shop_orders"]
        )
    order_lines = streaming.stream_orders_to_silver(
        spark_without_broadcasts, str(tmp_path), None, 1
    )
    assert collect_sorted_rows(order_lines) == build_valid_tables(2)["shop_orders"]


def test_late_report_filling_date_gap_triggers_alerts(spark, tmp_path):
    response_ids = itertools.count()

    def ingest_and_collect_alerts(load_day, *days):
        body = build_response_body(*[(7, march(day)) for day in days])
        source_dir = append_source_file(
            tmp_path, "oos_responses", [(next(response_ids), march(load_day), body)]
        )
        return collect_sorted_rows(
            streaming.stream_oos_alerts(spark, source_dir, str(tmp_path / "target"))
        )

    assert ingest_and_collect_alerts(5, 1, 2, 4, 5) == []
    assert ingest_and_collect_alerts(9, 3) == [
        (7, march(day), march(9)) for day in (3, 4, 5)
    ]


def test_malformed_response_bodies_are_quarantined(spark, tmp_path):
    # The malformed bodies are synthetic test data.
    bodies = [
        build_response_body((7, march(1))),
        "[]",
        '{"message": "busy"}',
        None,
        "<html>",
        '[{"product_id": 7',
    ]
    for response_id, body in enumerate(bodies):
        append_source_file(tmp_path, "oos_responses", [(response_id, march(1), body)])
    target_dir = str(tmp_path / "target")
    ingested = streaming.stream_oos_ingest(
        spark, str(tmp_path), target_dir, files_per_batch=3
    )
    quarantined = (
        StockOutSink(spark, target_dir).quarantine.read().select("response_id", "body")
    )
    assert collect_sorted_rows(ingested) == [(7, march(1))]
    assert collect_sorted_rows(quarantined) == list(enumerate(bodies))[3:]


def test_product_upsert_does_not_rewrite_unaffected_buckets(spark, tmp_path):
    def upsert(*rows):
        source_dir = append_source_file(tmp_path, "shop_products", rows)
        return streaming.stream_products_upsert(
            spark, source_dir, str(tmp_path / "target")
        )

    other_bucket_row = (IDS_PER_RANGE, "tea", 1, 1, march(1))
    before = upsert((1, "milk", 1, 1, march(1)), other_bucket_row)
    after = upsert((1, "oat milk", 1, 1, march(2)))
    assert collect_sorted_rows(after) == [
        (1, "oat milk", 1, 1, march(2)),
        other_bucket_row,
    ]
    [untouched_file] = set(before.inputFiles()) & set(after.inputFiles())
    assert "bucket=1" in untouched_file


def test_backlog_is_split_into_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "BATCH_BYTES_PER_CORE", 1)
    for _ in range(3):
        append_source_file(
            tmp_path, "shop_orders", build_valid_tables(2)["shop_orders"]
        )
    stream = running.read_stream(spark, str(tmp_path), ORDERS)
    batch_sizes = []
    running.catch_up(
        stream, lambda df, _: batch_sizes.append(df.count()), str(tmp_path / "target")
    )
    assert batch_sizes == [2, 2, 2]


def test_date_partitioned_source_can_be_streamed(spark, tmp_path):
    source_dir = write_partitioned_sources(tmp_path, build_valid_tables(1, 2))
    products = streaming.stream_products_upsert(spark, source_dir, files_per_batch=1)
    assert collect_sorted_rows(products) == [(1, "milk 2", 1, 1, march(2))]
