"""Test the daily load's handling of reruns, interruptions, malformed dumps and rollbacks."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import (
    inject_read_failure,
    march,
    build_valid_tables,
    write_dump,
    write_partitioned_sources,
)
from tillhouse import reports
from tillhouse.concurrency import TablesFailedError
from tillhouse.plans.bronze import land_dump
from tillhouse.plans.daily import DailyLoad, IncompleteRunError, load_run_dates
from tillhouse.plans.gold import roll_back
from tillhouse.plans.publish import PublishedStarSchema
from tillhouse.plans.reconcile import reconcile_warehouse
from tillhouse.plans.refresh import refresh_report, refresh_warehouse
from tillhouse.plans.silver import write_missing_snapshots
from tillhouse.schema import AISLES, ALL_TABLES, OOS, ORDERS, PRODUCTS
from tillhouse.sources.dumps import Dump, DumpFolder
from tillhouse.sources.layers import FileWarehouse, Lake
from tillhouse.star import StarSchema


class FailingOrdersSource(DumpFolder):
    """A source that simulates a read failure in the orders dump."""

    def dump(self, table, run_date=None):
        dump = super().dump(table, run_date)
        return (
            Dump(dump.load_date, inject_read_failure(dump.rows))
            if table is ORDERS
            else dump
        )


@pytest.fixture
def load(spark, tmp_path) -> DailyLoad:
    source = DumpFolder(
        spark, write_partitioned_sources(tmp_path, build_valid_tables(1, 2))
    )
    return DailyLoad(source, Lake(spark), FileWarehouse(spark))


def test_valid_run_is_accepted_and_idempotent(load):
    report = collect_sorted_rows(load.run())
    assert ("orders", march(2), 2, 2, 2, 0, True) in report and len(report) == 9
    assert collect_sorted_rows(load.run()) == report


def test_reports_row_counts_without_count_actions(spark, load, tmp_path, monkeypatch):
    load.load_table(ORDERS)
    write_dump(
        tmp_path, "shop_aisles", march(3), {"aisle_id": [1, 1], "aisle": ["tea", "tea"]}
    )
    dataframe_cls = type(spark.range(0))
    count_calls = []
    original_count = dataframe_cls.count

    def count_spy(df):
        count_calls.append(df.columns)
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    report = collect_sorted_rows(
        load_run_dates(load.source, load.lake, load.warehouse, [march(3)])
    )
    assert (march(3), "aisles", "loaded", march(3), 1, 0, False) in report
    assert (march(3), "orders", "missing", march(2), 2, 6, False) in report
    assert (march(3), "clients", "missing", None, 0, 0, False) in report
    assert count_calls == []


def test_counts_match_stored_rows_with_null_ids_duplicate_ids_and_empty_tables(
    load, tmp_path
):
    load_date = march(3)
    source_tables = build_valid_tables(3)
    source_tables["shop_clients"] += [
        (1, " Ann", 1, load_date),
        (None, "Bo", 1, load_date),
        (2, "", 1, load_date),
    ]
    source_tables["shop_orders"] = [(None, 1, None, None, None, None, load_date)] * 2
    source_tables["shop_aisles"] = [(1, None, load_date)]
    source_tables["oos_responses"] = [(3, load_date, "[]")]
    write_partitioned_sources(tmp_path, source_tables)
    report = collect_sorted_rows(load.run())
    assert ("clients", load_date, 4, 3, 3, 2, False) in report
    assert ("orders", load_date, 2, 1, 1, 0, False) in report
    assert ("aisles", load_date, 1, 0, 0, 0, False) in report
    assert ("oos", load_date, 0, 0, 0, 0, False) in report


def test_landed_files_are_plain_csv_and_json(load, tmp_path):
    write_dump(
        tmp_path,
        "shop_aisles",
        march(3),
        {"aisle_id": [1], "aisle": [' say "hi", \\ ']},
    )

    def load_and_read_bronze(table) -> str:
        load.load_table(table)
        files = Path(load.lake.root, "bronze", table.name).glob("load_date=*/part-*")
        return "".join(file.read_text() for file in files)

    assert load_and_read_bronze(AISLES) == 'aisle_id,aisle\n1," say ""hi"", \\ "\n'
    assert load_and_read_bronze(OOS) == '[{"product_id":1,"date":"2024-03-02"}]\n'


def test_new_column_propagates_to_warehouse(load, tmp_path):
    dump = {"floor": [" 2 "], "aisle": [" tea "], "aisle_id": [1]}
    write_dump(tmp_path, "shop_aisles", march(3), dump)
    load.load_table(AISLES)
    loaded_row = load.warehouse.read(AISLES).first()
    assert loaded_row.asDict() == {"floor": " 2 ", "aisle": "tea", "aisle_id": 1}


def test_missing_column_fails_only_affected_table(load, tmp_path):
    replace(load, run_date=march(1)).load_tables()
    dump_without_name = {"product_id": [1], "aisle_id": [1], "department_id": [1]}
    write_dump(tmp_path, "shop_products", march(3), dump_without_name)
    with pytest.raises(TablesFailedError, match="lacks product_name") as exc_info:
        load.run()
    assert list(exc_info.value.errors) == [PRODUCTS]
    assert collect_sorted_rows(load.warehouse.read(PRODUCTS)) == [(1, "milk 1", 1, 1)]
    assert load.warehouse.stored(ORDERS).load_date() == march(2)


def test_missing_feed_fails_run_but_still_produces_audit_report(load, tmp_path):
    source_tables = build_valid_tables(3)
    source_tables["shop_orders"].append((9, 1, 404, 1, "1", "2024-02-01", march(3)))
    del source_tables["oos_responses"]
    write_partitioned_sources(tmp_path, source_tables)
    with pytest.raises(IncompleteRunError, match="oos has no dump") as exc_info:
        replace(load, run_date=march(3)).run()
    report = collect_sorted_rows(exc_info.value.report)
    assert ("orders", march(3), 4, 4, 4, 1, False) in report
    assert ("oos", None, None, None, 0, 0, False) in report


def test_missing_dump_leaves_table_unchanged(load, tmp_path):
    source_tables = build_valid_tables(3)
    source_tables["shop_stores"] = [(2, 1, 1, march(3))]
    del source_tables["shop_orders"]
    write_partitioned_sources(tmp_path, source_tables)
    report_df = load_run_dates(
        load.source, load.lake, load.warehouse, [march(3), march(2)]
    )
    assert collect_sorted_rows(
        report_df.filter("table_name IN ('orders', 'stores')")
    ) == [
        (march(2), "orders", "loaded", march(2), 2, 0, True),
        (march(2), "stores", "loaded", march(2), 1, 0, True),
        (march(3), "orders", "missing", march(2), 2, 2, False),
        (march(3), "stores", "loaded", march(3), 1, 0, False),
    ]


def test_refresh_reports_current_load_date_per_table(spark, load):
    refresh_warehouse(load.source, load.warehouse, march(1)).results_or_raise()
    outcome = refresh_warehouse(
        FailingOrdersSource(spark, load.source.root), load.warehouse
    )
    report = {
        name: rest for name, *rest in refresh_report(load.warehouse, outcome).collect()
    }
    assert report.pop("orders")[:3] == ["failed", march(1), 1]
    assert list(report.values()) == [["loaded", march(2), 1, None]] * 7


def test_resume_preserves_completed_writes(spark, load):
    with pytest.raises(TablesFailedError):
        replace(load, source=FailingOrdersSource(spark, load.source.root)).run()
    layers = [load.lake.bronze(PRODUCTS), load.lake.silver(PRODUCTS)]
    completed_writes = [layer.finished() for layer in layers]
    assert ("orders", march(2), 2, 2, 2, 0, True) in collect_sorted_rows(
        replace(load, resume=True).run()
    )
    assert [layer.finished() for layer in layers] == completed_writes


def test_resumed_rerun_does_not_reuse_stale_snapshot(load):
    load.load_table(PRODUCTS)
    corrected_df = load.source.dump(PRODUCTS).rows.replace("milk 2", "oat milk")
    land_dump(load.lake, PRODUCTS, Dump(march(2), corrected_df))
    replace(load, resume=True).load_table(PRODUCTS)
    assert load.warehouse.read(PRODUCTS).first().product_name == "oat milk"


def test_writes_only_missing_snapshots(spark, load):
    failed_run = write_missing_snapshots(
        FailingOrdersSource(spark, load.source.root), load.lake
    )
    assert list(failed_run.errors) == [ORDERS]
    snapshots = write_missing_snapshots(load.source, load.lake).results_or_raise()
    assert [table for table, snapshot in snapshots.items() if snapshot.is_new] == [
        ORDERS
    ]
    assert snapshots[ORDERS].rows == 2


def test_reports_reflect_warehouse_rollback_and_roll_forward(spark, load):
    for run_date in (march(1), march(2)):
        replace(load, run_date=run_date).load_table(ORDERS)
    for run_date, expected_order_count in [(None, 1), (march(2), 2)]:
        roll_back(load.lake, load.warehouse, ORDERS, run_date)
        trend_df = reports.store_daily_trend(
            spark, load.source.root, load.warehouse.root
        )
        assert trend_df.first().order_count == expected_order_count
    assert load.lake.silver(ORDERS).dates() == [march(1), march(2)]


def test_reconciliation_detects_missing_duplicate_and_modified_rows(load):
    load.load_tables()
    orders_df = load.warehouse.read(ORDERS)
    products_df = load.warehouse.read(PRODUCTS)
    load.warehouse.replace(ORDERS, orders_df.union(orders_df.limit(1)), march(2))
    load.warehouse.replace(PRODUCTS, products_df.replace("milk 2", "milk"), march(2))
    load.warehouse.replace(AISLES, load.warehouse.read(AISLES).limit(0), march(2))
    report_df = reconcile_warehouse(load.source, load.warehouse)
    assert collect_sorted_rows(
        report_df.filter("missing_rows + surplus_rows > 0").drop("load_date")
    ) == [
        ("aisles", 1, 0, 1, 0),
        ("orders", 2, 3, 0, 1),
        ("products", 1, 1, 1, 1),
    ]


def test_rejections_cascade_and_record_reasons(spark, load, tmp_path):
    write_dump(
        tmp_path,
        "shop_aisles",
        march(3),
        {"aisle_id": [2, 2, None], "aisle": list("bac")},
    )
    published = PublishedStarSchema(spark, str(tmp_path / "published"))
    release = published.publish(StarSchema(spark, load.source.root).tables(ALL_TABLES))
    assert collect_sorted_rows(release.read(AISLES)) == [(2, "a")]
    assert collect_sorted_rows(release.rejects(AISLES)) == [
        (2, "b", "repeated_key"),
        (None, "c", "null_key"),
    ]
    assert collect_sorted_rows(release.rejects(PRODUCTS).select("reason")) == [
        ("unknown_aisle_id",)
    ]
    assert (
        collect_sorted_rows(release.rejects(ORDERS).select("reason"))
        == [("unknown_product_id",)] * 2
    )


def test_failed_release_publishes_no_tables(spark, load, tmp_path):
    published = PublishedStarSchema(spark, str(tmp_path / "published"))
    tables = StarSchema(spark, load.source.root).tables(ALL_TABLES)
    published.publish(tables)
    changes = {
        AISLES: tables[AISLES].replace("dairy", "tea"),
        ORDERS: inject_read_failure(tables[ORDERS]),
    }
    with pytest.raises(TablesFailedError):
        published.publish(tables | changes)
    assert collect_sorted_rows(published.current().read(AISLES)) == [(1, "dairy")]
