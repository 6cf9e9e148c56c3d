"""Test each job on small synthetic datasets against hand-calculated expected results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests.comparing import assert_same_rows
from tests.tables import build_response_body, march, write_sources
from tillhouse.jobs import JOBS

EARLIER, LATEST = march(20), march(25)
MARCH = march(1)


class Example(NamedTuple):
    """A test case: source tables, expected rows and an optional filter on the job's output."""

    shop: dict[str, list[tuple]]
    rows: list[tuple]
    condition: str = "true"


def dump(load_date: date, *rows: tuple) -> list[tuple]:
    return [(*row, load_date) for row in rows]


def make_order_line(order, product, client=1, store=1, quantity="1", day=4) -> tuple:
    return (
        order,
        product,
        client,
        store,
        quantity,
        str(march(day)) if isinstance(day, int) else day,
    )


def responses(*loads: tuple[int, str | None]) -> list[tuple]:
    return [
        (response_id, march(day), body) for response_id, (day, body) in enumerate(loads)
    ]


def csv_files(*files: tuple[str, str | None]) -> dict[str, list[tuple]]:
    return {
        "landed_csv": [(file_id, MARCH, *file) for file_id, file in enumerate(files)]
    }


BROKEN_KEYS = {
    "shop_aisles": dump(LATEST, (1, "tea"), (1, " tea "), (None, "a"), (None, "b")),
    "shop_departments": dump(LATEST, (1, "food"), (1, "drink"), (1, "drink")),
    "shop_location_areas": dump(LATEST, (1, "north")),
    "shop_store_types": dump(LATEST, (1, "kiosk")),
    "shop_stores": dump(LATEST, (1, 1, 9), (2, None, 1)),
    "shop_clients": dump(EARLIER, (3, "Cy", 1))
    + dump(LATEST, (1, "Ann", 9), (2, None, 1)),
    "shop_products": dump(LATEST, (1, "mint", 1, 1)),
    "shop_orders": dump(
        LATEST,
        *[make_order_line(1, 1, client=2)] * 2,
        make_order_line(2, 1, client=2, quantity="2 pcs"),
        make_order_line(3, 1, client=3, store=None, quantity="-1"),
        make_order_line(4, 8, client=None, store=7, day="2024-02-30"),
        make_order_line(5, None, client=4),
        make_order_line(6, 1, quantity="", day=None),
    ),
    "oos_responses": responses(
        (25, build_response_body((1, LATEST), (9, LATEST), ("sku", LATEST)))
    ),
}

TWO_ORDER_DUMPS = {
    "shop_orders": dump(
        EARLIER,
        make_order_line(1, 1),
        make_order_line(2, 1, quantity="2"),
        make_order_line(3, 1, store=2),
    )
    + dump(
        LATEST,
        make_order_line(1, 1, quantity="+1"),
        make_order_line(2, 1, quantity="2"),
        make_order_line(2, 1, client=5, quantity="-1"),
        make_order_line(4, 1, day=19),
        make_order_line(5, 1, day=20),
        make_order_line(5, 2, client=None, day="2024-3-20"),
    )
}

RECATEGORIZED_PRODUCTS = {
    "shop_products": dump(march(5), (1, "mint", 1, 1), (2, "sage", 3, 3))
    + dump(march(10), (1, "mint", 2, 1)),
    "shop_orders": dump(
        LATEST,
        make_order_line(1, 1, day=1),
        make_order_line(2, 1, day=10),
        make_order_line(3, 2, day=12),
        make_order_line(4, 1, day=None),
        make_order_line(5, 9),
    ),
}

# 4 March 2024 is a Monday.
SALES = {
    "shop_aisles": dump(LATEST, (10, "tea")),
    "shop_departments": dump(LATEST, (100, "food")),
    "shop_location_areas": dump(LATEST, (1, "north"), (2, "south")),
    "shop_store_types": dump(LATEST, (5, "kiosk")),
    "shop_stores": dump(LATEST, (1, 1, 5), (2, 2, 5)),
    "shop_clients": dump(LATEST, (1, "Ann", 1), (1, "Zed", 2), (2, "Bo", 1)),
    "shop_products": dump(
        LATEST, (1, "mint", 10, 100), (2, "sage", 20, 100), (4, "rue", 10, 100)
    ),
    "shop_orders": dump(
        LATEST,
        *[make_order_line(1, 1, quantity="10")] * 2,
        make_order_line(1, 2, quantity="3"),
        make_order_line(2, 1, store=2, quantity="6", day=18),
        make_order_line(3, 3, client=2, day=5),
        make_order_line(4, 2, client=None, store=None, quantity="-2", day=None),
    ),
}

STOCK_OUTS = {
    "shop_products": dump(
        LATEST, (1, "mint", 10, 100), (2, "sage", 10, 100), (3, "rue", 10, None)
    ),
    "shop_orders": dump(
        LATEST,
        *[
            make_order_line(order, product, day=1)
            for order in range(5)
            for product in (1, 2)
        ],
        make_order_line(7, 2, quantity="30", day=3),
        make_order_line(8, 1, day=5),
    ),
    "oos_responses": responses(
        (1, "[]"),
        (3, build_response_body((1, march(2)), (1, march(3)), (1, march(3)))),
        (3, "<html>"),
        (6, build_response_body((1, march(5)), (9, march(6)))),
    ),
}

EXAMPLES = {
    "key_audit": Example(
        BROKEN_KEYS,
        [
            ("aisles", "aisle_id", "pk", 3, False),
            ("departments", "department_id", "pk", 1, False),
            ("oos", "product_id", "fk", 1, False),
            ("orders", "client_id", "fk", 3, False),
            ("orders", "product_id", "fk", 1, False),
            ("orders", "store_id", "fk", 1, False),
            ("stores", "store_type_id", "fk", 1, False),
        ],
        "violations > 0 OR accepted",
    ),
    "pk_violations": Example(
        BROKEN_KEYS,
        [
            ("aisles", 1, 2, 1, "equal_rows"),
            ("aisles", None, 2, 2, "null_key"),
            ("departments", 1, 2, 2, "conflict"),
        ],
    ),
    "fk_orphans": Example(
        BROKEN_KEYS,
        [
            ("oos", "product_id", 9, 1, "unknown"),
            ("orders", "client_id", 2, 2, "cleaned_away"),
            ("orders", "client_id", 3, 1, "deleted"),
            ("orders", "product_id", 8, 1, "unknown"),
            ("orders", "store_id", 7, 1, "unknown"),
            ("stores", "store_type_id", 9, 1, "unknown"),
        ],
    ),
    "orders_quarantine": Example(
        BROKEN_KEYS,
        [
            (1, 1, 2, 1, "1", "2024-03-04", 2, "unknown_client"),
            (2, 1, 2, 1, "2 pcs", "2024-03-04", 1, "bad_quantity,unknown_client"),
            (3, 1, 3, None, "-1", "2024-03-04", 1, "unknown_client"),
            (
                4,
                8,
                None,
                7,
                "1",
                "2024-02-30",
                1,
                "bad_date,unknown_product,unknown_store",
            ),
            (5, None, 4, 1, "1", "2024-03-04", 1, "no_product,unknown_client"),
        ],
    ),
    "column_profile": Example(
        {
            "shop_aisles": dump(
                LATEST, (10, "tea"), (10, " téa "), (2, "  "), (2, ""), (None, None)
            )
        },
        [
            ("aisles", LATEST, "aisle", 5, 1, 2, 1, 4, 5),
            ("aisles", LATEST, "aisle_id", 5, 1, 0, 0, 2, 2),
        ],
    ),
    "csv_file_check": Example(
        csv_files(
            ("aisles", 'floor,aisle,aisle_id\r\n1,"a\n""b""",1\r\n1,c,2'),
            ("aisles", "aisle_id,name,Aisle\n"),
            ("aisles", "aisle_id,aisle\n1,a,b\n"),
            ("aisles", 'aisle_id,aisle\n1,"open\n'),
            ("aisles", "aisle_id,aisle,aisle\n"),
            ("aisles", None),
            ("tills", ""),
        ),
        [
            (0, MARCH, "aisles", "ok", 2, "", "floor"),
            (1, MARCH, "aisles", "missing_column", None, "aisle", "Aisle,name"),
            (2, MARCH, "aisles", "malformed", None, None, None),
            (3, MARCH, "aisles", "malformed", None, None, None),
            (4, MARCH, "aisles", "malformed", None, None, None),
            (5, MARCH, "aisles", "empty", None, None, None),
            (6, MARCH, "tills", "unknown_table", None, None, None),
        ],
    ),
    "csv_replay_clients": Example(
        csv_files(
            (
                "clients",
                'id,fullname,location_area_id\n007," Lee, ""Al"" ",n/a\n8,"",1\n9,Bo,1',
            ),
            ("clients", "remark,fullname,location_area_id,id\n,Bo,1,9\n vip ,Bo,1,9\n"),
            ("clients", "id,fullname\n10,Cy\n"),
        ),
        [
            (MARCH, 7, 'Lee, "Al"', None, None),
            (MARCH, 9, "Bo", 1, None),
            (MARCH, 9, "Bo", 1, " vip "),
        ],
    ),
    "csv_replay_orders": Example(
        csv_files(
            (
                "orders",
                "product_id,order_id,client_id,store_id,quantity,order_date\n"
                "7,1,2,3,+4,2024-3-4\n7,1,2,3,+4,2024-3-4\n007,1,2,3,+4,2024-3-4\n"
                "7.0,2,,3,2.5,n/a\n,3,2,3,1,2024-03-04\n",
            )
        ),
        [
            *[(MARCH, 1, 7, 2, 3, 4, march(4), None)] * 2,
            (MARCH, 2, None, None, 3, None, None, None),
        ],
    ),
    "dump_drift": Example(
        TWO_ORDER_DUMPS, [("orders", LATEST, EARLIER, 1, 5, 2, 7 / 8)]
    ),
    "late_order_lines": Example(TWO_ORDER_DUMPS, [(4, 1, march(19), LATEST, 6)]),
    "order_conflicts": Example(TWO_ORDER_DUMPS, [(2, 2, 2, 1, 1, 1)]),
    "orders_change_feed": Example(
        TWO_ORDER_DUMPS,
        [
            (LATEST, 2, 1, "update", 2, 1, 1, 1, march(4)),
            (LATEST, 3, 1, "delete", 1, None, 1, 2, march(4)),
            (LATEST, 4, 1, "insert", None, 1, 1, 1, march(19)),
            (LATEST, 5, 1, "insert", None, 1, 1, 1, march(20)),
            (LATEST, 5, 2, "insert", None, 1, None, 1, march(20)),
        ],
    ),
    "order_headers": Example(
        {
            "shop_orders": dump(
                LATEST,
                make_order_line(1, 1, 1, 3),
                make_order_line(1, 2, 7, 2),
                make_order_line(1, 3, 7, None),
            )
        },
        [(1, 7, 2, march(4), 3, 3, True)],
    ),
    "orders_product_as_of": Example(
        RECATEGORIZED_PRODUCTS,
        [
            (1, 1, 1, march(1), 1, 1, 1),
            (2, 1, 1, march(10), 2, 2, 1),
            (3, 2, 1, march(12), 1, 3, 3),
            (4, 1, 1, None, None, None, None),
            (5, 9, 1, march(4), None, None, None),
        ],
    ),
    "inferred_products": Example(
        RECATEGORIZED_PRODUCTS,
        [
            (1, "mint", 2, 1, march(10), "current"),
            (2, "sage", 3, 3, march(5), "restored"),
            (9, None, None, None, None, "placeholder"),
        ],
    ),
    "dimension_change_feed": Example(
        RECATEGORIZED_PRODUCTS,
        [
            ("products", march(10), 1, "aisle_id", "update", "1", "2"),
            ("products", march(10), 2, "aisle_id", "delete", "3", None),
            ("products", march(10), 2, "department_id", "delete", "3", None),
            ("products", march(10), 2, "product_name", "delete", "sage", None),
        ],
    ),
    "order_lines_wide": Example(
        SALES,
        [
            (
                2,
                1,
                1,
                2,
                6,
                march(18),
                "mint",
                "tea",
                "food",
                "Ann",
                "north",
                "kiosk",
                "south",
            ),
            (
                3,
                3,
                2,
                1,
                1,
                march(5),
                None,
                None,
                None,
                "Bo",
                "north",
                "kiosk",
                "north",
            ),
            (4, 2, None, None, -2, None, "sage", None, "food", None, None, None, None),
        ],
        "order_id > 1",
    ),
    "department_aisle_rollup": Example(
        SALES,
        [
            ("aisle", MARCH, 100, 10, 2, 2, 16),
            ("aisle", MARCH, 100, 20, 1, 1, 3),
            ("aisle", MARCH, None, None, 1, 1, 1),
            ("aisle", None, 100, 20, 1, 1, -2),
            ("department", MARCH, 100, None, 3, 2, 19),
            ("department", MARCH, None, None, 1, 1, 1),
            ("department", None, 100, None, 1, 1, -2),
            ("month", MARCH, None, None, 4, 3, 20),
            ("month", None, None, None, 1, 1, -2),
            ("total", None, None, None, 5, 4, 18),
        ],
    ),
    "store_type_area_cube": Example(
        SALES,
        [
            (0, 5, 1, 1, 2, 1, 1, 13),
            (0, 5, 1, 2, 1, 1, 1, 1),
            (0, 5, 2, 1, 1, 1, 1, 6),
            (0, None, None, None, 1, 1, 0, -2),
            (3, 5, None, None, 4, 3, 2, 20),
            (3, None, None, None, 1, 1, 0, -2),
            (6, None, None, 1, 3, 2, 1, 19),
            (6, None, None, 2, 1, 1, 1, 1),
            (6, None, None, None, 1, 1, 0, -2),
            (7, None, None, None, 5, 4, 2, 18),
        ],
        "grouping_mask IN (0, 3, 6, 7)",
    ),
    "top_products_per_area": Example(
        SALES,
        [
            (1, MARCH, 1, 1, "mint", 10),
            (1, MARCH, 2, 2, "sage", 3),
            (1, MARCH, 3, 3, None, 1),
            (2, MARCH, 1, 1, "mint", 6),
        ],
    ),
    # The cumulative share is exactly 80% before the second product and 95% before the third.
    "product_abc_classes": Example(
        SALES,
        [
            (1, 16, 1, 16, "A"),
            (2, 3, 2, 19, "B"),
            (3, 1, 3, 20, "C"),
            (4, 0, 4, 20, "unsold"),
        ],
    ),
    "client_activity_scores": Example(
        SALES, [(1, 7, 2, 19, 3, 3, 3), (2, 20, 1, 1, 1, 1, 1)]
    ),
    "cohort_retention": Example(
        SALES, [(march(4), 0, 2, 2, 1.0), (march(4), 2, 1, 2, 0.5)]
    ),
    "product_reorder_rate": Example(
        SALES, [(1, 2, 1, 0.5, 14.0), (2, 1, 1, 0.0, None), (3, 1, 1, 0.0, None)]
    ),
    "client_area_flows": Example(
        SALES,
        [(1, 1, 3, 2, 14, 0.75), (1, 2, 1, 1, 6, 0.25), (None, None, 1, 0, -2, 1.0)],
    ),
    "oos_day_status": Example(
        STOCK_OUTS,
        [
            (march(1), 1, 0, 0, "no_data"),
            (march(3), 2, 1, 3, "ok"),
            (march(6), 1, 0, 2, "ok"),
            *[(march(day), 0, 0, 0, "missing") for day in (2, 4, 5)],
        ],
    ),
    "oos_spells": Example(
        STOCK_OUTS,
        [
            (1, march(2), march(3), 2, None),
            (1, march(5), march(5), 1, 2),
            (9, march(6), march(6), 1, None),
        ],
    ),
    "oos_rate_by_department": Example(
        STOCK_OUTS,
        [
            *[(march(day), 100, 2, 1, 0.5) for day in (2, 3, 5)],
            (march(6), 100, 2, 0, 0.0),
            *[(march(day), None, 1, 0, 0.0) for day in (2, 3, 5, 6)],
        ],
    ),
    "oos_lost_units": Example(
        STOCK_OUTS,
        [
            (1, march(2), 0, 1, 5, 5.0),
            (1, march(3), 0, 1, 5, 5.0),
            (1, march(5), 1, 2, 5, 1.5),
            (9, march(6), 0, 5, 0, 0.0),
        ],
    ),
    "oos_substitutes": Example(STOCK_OUTS, [(1, 2, 3, 30, 5, 4.0)]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(job: str, source_dir: str) -> list:
        return JOBS[job](spark, source_dir).filter(EXAMPLES[job].condition).collect()

    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(
            run_job,
            job,
            write_sources(tmp_path_factory.mktemp(job), EXAMPLES[job].shop),
        )
        for job in (item.callspec.params["job"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job].rows)
