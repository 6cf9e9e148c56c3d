"""History tables are identical whether loaded incrementally or backfilled in one run."""

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    build_response_body,
    append_source_file,
    inject_read_failure,
    march,
    create_order_lines_df,
    create_file_backed_df,
    write_sources,
)
from tillhouse import history, reports
from tillhouse.history.clients import CLIENT_STATE_SCHEMA, upsert_clients
from tillhouse.history.merging import OutOfOrderError
from tillhouse.history.orders import KEYED_ORDERS_SCHEMA, merge_orders
from tillhouse.history.stock_outs import StockOutHistory
from tillhouse.history.store_totals import StoreDayTotals
from tillhouse.plain_sql import build_query
from tillhouse.schema import CLIENTS, ORDERS
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.tables import StoredTable

APRIL = march(1).replace(month=4)


@pytest.mark.parametrize(
    "job", ["orders_merge", "clients_upsert", "products_history", "oos_history_merge"]
)
def test_incremental_run_resumes_from_stored_table(spark, awkward_shop, tmp_path, job):
    earlier_tables = {
        name: [
            row
            for row in rows
            if row[1 if name == "oos_responses" else -1] <= march(23)
        ]
        for name, rows in generate_edge_case_tables().items()
        if name != "landed_csv"
    }
    run_job = getattr(history, job)
    target_dir = str(tmp_path / "target")
    run_job(spark, write_sources(tmp_path / "earlier", earlier_tables), target_dir)
    assert_matches_sql(
        run_job(spark, awkward_shop, target_dir), build_query(job), awkward_shop
    )

    files = set(tmp_path.glob("target/**/*"))
    run_job(spark, awkward_shop, target_dir)
    assert files and set(tmp_path.glob("target/**/*")) == files


@pytest.mark.parametrize(
    "job, name, row",
    [
        (
            "orders_merge",
            "shop_orders",
            lambda key, day: (key, 1, 1, 1, str(day.day), None, day),
        ),
        (
            "clients_upsert",
            "shop_clients",
            lambda key, day: (key, f"as of {day}", 1, day),
        ),
        (
            "products_history",
            "shop_products",
            lambda key, day: (key, f"as of {day}", 1, 1, day),
        ),
        (
            "oos_history_merge",
            "oos_responses",
            lambda key, day: (key, day, build_response_body((key, march(1)))),
        ),
    ],
    ids=["orders", "clients", "products", "stock_outs"],
)
def test_late_arriving_and_appended_dumps_match_full_rebuild(
    spark, tmp_path, job, name, row
):
    for day, keys in [(1, [0, 1]), (3, [0, 3]), (2, [0, 2, 3]), (3, [4]), (1, [3])]:
        source_dir = append_source_file(
            tmp_path / "inbox", name, [row(key, march(day)) for key in keys]
        )
        history_df = getattr(history, job)(spark, source_dir, str(tmp_path / "target"))
        assert_matches_sql(history_df, build_query(job), source_dir)


def test_old_dumps_are_only_required_for_replay(spark, tmp_path):
    def upsert(*days):
        dumps = {"shop_clients": [(day, "Ann", 1, march(day)) for day in days]}
        source_dir = write_sources(tmp_path / "-".join(map(str, days)), dumps)
        return collect_sorted_rows(
            history.clients_upsert(spark, source_dir, str(tmp_path)).select("id")
        )

    upsert(1, 3)
    assert upsert(4) == [(1,), (3,), (4,)]
    with pytest.raises(OutOfOrderError, match="2024-03-03"):
        upsert(2, 4)


def test_change_feed_filters_by_start_date(spark, awkward_shop):
    start_date = DumpFolder(spark, awkward_shop).latest_date(ORDERS)
    all_changes = collect_sorted_rows(history.orders_change_feed(spark, awkward_shop))
    recent_changes = collect_sorted_rows(
        history.orders_change_feed(spark, awkward_shop, start_date)
    )
    assert (
        recent_changes
        == [row for row in all_changes if row[0] == start_date]
        != all_changes
    )


def test_reports_combine_stock_out_history_with_unmerged_responses(spark, tmp_path):
    responses = [
        (day, march(day), build_response_body((7, march(day)))) for day in (1, 2, 3)
    ]
    earlier_dir = write_sources(tmp_path / "earlier", {"oos_responses": responses[:2]})
    later_dir = write_sources(tmp_path / "later", {"oos_responses": responses[2:]})
    history.oos_history_merge(spark, earlier_dir, str(tmp_path / "warehouse"))
    periods_df = reports.oos_spells(spark, later_dir, str(tmp_path / "warehouse"))
    assert collect_sorted_rows(periods_df) == [(7, march(1), march(3), 3, None)]


@pytest.mark.parametrize(
    "merge, table, columns",
    [
        (merge_orders, ORDERS, KEYED_ORDERS_SCHEMA),
        (upsert_clients, CLIENTS, CLIENT_STATE_SCHEMA),
    ],
    ids=["orders", "clients"],
)
def test_repeated_failed_and_out_of_order_merges_leave_table_unchanged(
    spark, small_shop, tmp_path, merge, table, columns
):
    source = DumpFolder(spark, small_shop)
    target = StoredTable(spark, str(tmp_path), columns)
    earliest_dump = source.earliest_dump(table)
    latest_dump = source.dump(table)
    for dump in (earliest_dump, latest_dump):
        merge(target, dump.rows, dump.load_date)
    expected = collect_sorted_rows(target.read())

    merge(target, latest_dump.rows, latest_dump.load_date)
    with pytest.raises(Exception, match="made to fail"):
        merge(target, inject_read_failure(earliest_dump.rows), latest_dump.load_date)
    with pytest.raises(OutOfOrderError):
        merge(target, earliest_dump.rows, earliest_dump.load_date)
    assert collect_sorted_rows(target.read()) == expected


def test_stock_out_loads_merge_in_any_order_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    stock_outs = StockOutHistory(spark, str(tmp_path))

    def merge(*rows):
        stock_outs.merge(
            create_file_backed_df(
                spark, rows, "product_id long, date date, load_date date"
            )
        )

    merge((1, march(1), march(5)), (1, APRIL, APRIL))
    april_files = stock_outs.stored.read_date(APRIL).inputFiles()
    for load_date in (march(9), march(1), march(9)):
        merge((1, march(1), load_date))
    assert collect_sorted_rows(stock_outs.read()) == [
        (1, march(1), march(1), march(9)),
        (1, *[APRIL] * 3),
    ]
    assert stock_outs.stored.read_date(APRIL).inputFiles() == april_files


def test_store_totals_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    totals = StoreDayTotals(spark, str(tmp_path))
    unchanged_line = (1, 1, 1, 1, 2, APRIL)
    totals.refresh(
        create_order_lines_df(
            spark, [unchanged_line, (2, 1, 1, 1, 3, march(1)), (3, 1, 1, None, 1, None)]
        )
    )
    april_files = totals.stored.read_date(APRIL).inputFiles()

    outcomes_df = totals.refresh(
        create_order_lines_df(spark, [unchanged_line, (2, 1, 1, 1, 4, march(1))])
    )
    assert [row[-1] for row in collect_sorted_rows(outcomes_df)] == [
        "updated",
        "kept",
        "deleted",
    ]
    assert collect_sorted_rows(totals.read()) == [(1, march(1), 1, 4), (1, APRIL, 1, 2)]
    assert totals.stored.read_date(APRIL).inputFiles() == april_files
