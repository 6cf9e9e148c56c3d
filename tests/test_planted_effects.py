"""Jobs with no ground truth in real data recover known effects injected into synthetic data."""

import math
from datetime import date, timedelta
from itertools import count
from statistics import fmean

import numpy as np
import pytest

from tests.comparing import run_reference_sql, collect_sorted_rows
from tests.tables import (
    build_response_body,
    march,
    create_order_lines_df,
    create_file_backed_df,
    write_sources,
)
from tillhouse import models
from tillhouse.models.anomalies import score_orders
from tillhouse.models.true_demand import estimate_demand
from tillhouse.quality.stores import check_store_volumes
from tillhouse.reports.returns import match_returns

DAILY_BUYERS = {product: 8 + product % 5 for product in range(12)}
SUBSTITUTION_RATE = 0.6


def generate_shop_with_stock_outs(num_days: int) -> dict[str, list[tuple]]:
    """Generate tables where substitute products 2n and 2n + 1 have a 50% daily chance of one stock-out."""
    rng = np.random.default_rng(0)
    order_ids = count()
    load_date = march(1) + timedelta(num_days)
    orders, responses = [], []
    for offset in range(num_days):
        day, buyer_counts = march(1) + timedelta(offset), []
        out_of_stock = {
            even_id + int(rng.integers(2))
            for even_id in range(0, 12, 2)
            if rng.random() < 0.5
        }
        responses.append(
            (
                offset,
                day,
                build_response_body(*[(product, day) for product in out_of_stock]),
            )
        )
        for product, buyers in DAILY_BUYERS.items():
            if product not in out_of_stock:
                displaced_buyers = (
                    DAILY_BUYERS[product ^ 1] if product ^ 1 in out_of_stock else 0
                )
                buyer_counts.append(
                    (
                        product,
                        rng.poisson(buyers + SUBSTITUTION_RATE * displaced_buyers),
                    )
                )
        # The first order of each day includes every product sold, linking them by co-occurrence.
        shared_order_id = next(order_ids)
        orders += [
            (
                next(order_ids) if buyer else shared_order_id,
                product,
                1,
                1,
                "1",
                str(day),
                load_date,
            )
            for product, buyers in buyer_counts
            for buyer in range(buyers)
        ]
    products = [
        (product, "tea", product // 2, 1, load_date) for product in DAILY_BUYERS
    ]
    return {
        "shop_orders": orders,
        "oos_responses": responses,
        "shop_products": products,
    }


def test_true_demand_is_recovered_from_distorted_sales(spark, tmp_path):
    source_dir = write_sources(tmp_path, generate_shop_with_stock_outs(150))
    rows = models.oos_true_demand(spark, source_dir).collect()
    assert {row.product_id: row.true_daily_demand for row in rows} == pytest.approx(
        DAILY_BUYERS, rel=0.08
    )

    def mean_absolute_error(column: str) -> float:
        return fmean(abs(row[column] - DAILY_BUYERS[row.product_id]) for row in rows)

    assert (
        mean_absolute_error("true_daily_demand")
        < mean_absolute_error("observed_daily_units") / 3
    )
    expected_lost_units = sum(
        row.days_out * DAILY_BUYERS[row.product_id] for row in rows
    )
    assert sum(row.lost_units for row in rows) == pytest.approx(
        expected_lost_units, rel=0.1
    )
    assert sum(row.substitute_units for row in rows) == pytest.approx(
        SUBSTITUTION_RATE * expected_lost_units, rel=0.15
    )


def test_in_stock_days_without_sales_count_as_zero_demand(spark):
    dates = [march(day) for day in range(1, 11)]
    # Product 1 sells 4 units on one of its 8 days in stock. Product 2 keeps daily totals constant.
    daily_sales = [
        (1, march(1), 4, False),
        (1, march(9), 0, True),
        (1, march(10), 0, True),
    ]
    daily_sales += [(2, day, 6 if day == march(1) else 10, False) for day in dates]
    demand_df = estimate_demand(
        create_file_backed_df(
            spark,
            daily_sales,
            "product_id bigint, date date, units bigint, is_out boolean",
        ),
        create_file_backed_df(
            spark, [], "product_id bigint, other_id bigint, together bigint"
        ),
        dates,
    )
    assert collect_sorted_rows(demand_df)[0] == pytest.approx(
        (1, 8, 2, 0.4, 0.5, 1.0, 0.0)
    )


def test_order_anomalies_are_relative_to_client_history(spark):
    rng, lines = np.random.default_rng(0), []

    def add_order(order_id, client, department, store, scale):
        for product in rng.choice(8, rng.integers(3, 7), replace=False).tolist():
            quantity = scale * int(rng.integers(1, 4))
            lines.append(
                (order_id, 10 * department + product, client, store, quantity, march(1))
            )

    # Client 0 always buys in bulk, so its large orders are not anomalous. Each of the three
    # injected anomalies would be normal for a different client.
    for order_id in range(800):
        client = order_id % 20
        add_order(
            order_id,
            client,
            department=client % 10,
            store=client % 7,
            scale=1 if client else 50,
        )
    add_order(-1, client=1, department=1, store=1, scale=50)
    add_order(-2, client=2, department=7, store=2, scale=1)
    add_order(-3, client=3, department=3, store=6, scale=1)
    catalogue = [(product, product // 10) for product in range(100)]
    products_df = create_file_backed_df(
        spark, catalogue, "product_id bigint, department_id bigint"
    )

    flagged_df = score_orders(create_order_lines_df(spark, lines), products_df).filter(
        "is_flagged"
    )
    reasons = dict(flagged_df.select("order_id", "main_reason").collect())
    assert reasons.pop(-2) in ("product", "department")
    assert reasons == {-1: "size", -3: "store"}


def test_all_edge_case_orders_get_finite_anomaly_scores(spark, awkward_shop):
    order_ids = {line[0] for line in run_reference_sql("gold_orders", awkward_shop)} - {
        None
    }
    rows = models.order_anomaly_scores(spark, awkward_shop).collect()
    assert sorted(row.order_id for row in rows) == sorted(order_ids)
    assert all(0 <= row.anomaly_score < math.inf for row in rows)


def test_demand_is_non_negative_for_edge_case_sales(spark, awkward_shop):
    rows = models.oos_true_demand(spark, awkward_shop).collect()
    assert rows and len({row.product_id for row in rows}) == len(rows)
    assert all(
        value is None or 0 <= value < math.inf for row in rows for value in row[1:]
    )


def test_volume_check_flags_missing_and_duplicate_uploads_but_not_busy_days(spark):
    rng, order_ids = np.random.default_rng(0), count()
    upload_counts = {(3, 5): 0, (6, 20): 2}
    lines = [
        (next(order_ids), 1, 1, store, 1, march(day))
        for store in range(1, 7)
        for day in range(1, 29)
        for _ in range(rng.poisson(store * (30 if day == 9 else 10)))
        for _ in range(upload_counts.get((store, day), 1))
    ]
    flagged_df = check_store_volumes(create_order_lines_df(spark, lines)).filter(
        "status != 'ok'"
    )
    assert collect_sorted_rows(
        flagged_df.select("store_id", "order_date", "status")
    ) == [
        (3, march(5), "low"),
        (6, march(20), "high"),
    ]


def generate_constant_sales(is_open) -> list[tuple]:
    """Generate exactly 60 orders per open day for each of six stores over 28 days."""
    order_ids = count()
    return [
        (next(order_ids), 1, 1, store, 1, march(day))
        for store in range(1, 7)
        for day in range(1, 29)
        for _ in range(60 * is_open(store, day))
    ]


def test_volume_check_ignores_days_before_store_opens(spark):
    lines = generate_constant_sales(lambda store, day: store < 6 or day >= 22)
    misdated_lines = [
        (-1, 1, 1, 6, 1, date(1900, 1, 1)),
        (-2, 1, 1, 6, 1, date(2099, 12, 31)),
    ]
    rows = check_store_volumes(
        create_order_lines_df(spark, lines + misdated_lines), march(29)
    ).collect()
    assert len(rows) == 5 * 28 + 7 and {row.status for row in rows} == {"ok"}
    assert [row.expected_orders for row in rows] == pytest.approx([60] * len(rows))


def test_volume_check_flags_missing_upload_on_latest_day(spark):
    lines_df = create_order_lines_df(
        spark, generate_constant_sales(lambda store, day: (store, day) != (2, 28))
    )
    flagged_df = check_store_volumes(lines_df, march(29)).filter("status != 'ok'")
    assert collect_sorted_rows(flagged_df.drop("expected_orders", "deviation")) == [
        (2, march(28), 0, "low")
    ]


def test_single_conflicting_line_does_not_reassign_order_to_another_client(spark):
    lines = [(1, product, 7, 5, 1, march(1)) for product in (1, 2)] + [
        (1, 3, 1, 1, 1, march(1))
    ]
    products_df = create_file_backed_df(
        spark, [], "product_id bigint, department_id bigint"
    )
    [order] = score_orders(create_order_lines_df(spark, lines), products_df).collect()
    assert (order.client_id, order.store_id, order.line_count) == (7, 5, 3)


def test_returns_match_only_prior_purchases_not_yet_returned(spark):
    transactions = [(1, -2), (2, 3), (4, -1), (9, -3)]
    lines_df = create_order_lines_df(
        spark, [(day, 1, 1, 1, units, march(day)) for day, units in transactions]
    )
    assert collect_sorted_rows(
        match_returns(lines_df).drop("client_id", "product_id")
    ) == [
        (march(1), 2, None, None, 2),
        (march(4), 1, march(2), 2, 0),
        (march(9), 3, march(2), 7, 1),
    ]
