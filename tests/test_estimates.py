"""Sketches and samples stay within their stated error bounds of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.comparing import connect, sort_rows, run_reference_sql, collect_sorted_rows
from tillhouse import plans, reports
from tillhouse.reports.estimates import estimate_heavy_hitters
from tillhouse.schema import CLIENTS, PRODUCTS, STORES
from tillhouse.sources.layers import FileWarehouse


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_client_reach_approximates_distinct_count(spark, shop):
    departments = {
        product[0]: product[-1]
        for product in run_reference_sql("unique_products", shop)
    }
    clients_by_group = defaultdict(list)
    for _, product, client, _, _, day in run_reference_sql("gold_orders", shop):
        if client is not None and day is not None:
            for week in (day - timedelta(day.weekday()), None):
                clients_by_group[departments.get(product), week].append(client)
    reach_df = reports.approx_client_reach(spark, shop)
    for department, week, line_count, estimate in reach_df.collect():
        group_clients = clients_by_group.pop((department, week))
        assert line_count == len(group_clients)
        assert estimate == pytest.approx(len(set(group_clients)), rel=0.05, abs=1)
    assert not clients_by_group


def test_basket_quantiles_are_within_rank_tolerance(spark, shop):
    baskets = defaultdict(Counter)
    for order, _, _, store, quantity, _ in run_reference_sql("gold_orders", shop):
        if None not in (order, store, quantity) and quantity > 0:
            baskets[store][order] += quantity
    for store, count, *estimates in reports.approx_basket_quantiles(
        spark, shop
    ).collect():
        sizes = sorted(baskets.pop(store).values())
        assert count == len(sizes)
        tolerance = 0.005 * count + 1
        for quantile, size in zip((0.5, 0.9, 0.99), estimates, strict=True):
            first_rank = bisect_left(sizes, size) + 1
            last_rank = bisect_right(sizes, size)
            assert (
                size in sizes
                and first_rank - tolerance <= quantile * count <= last_rank + tolerance
            )
    assert not baskets


def test_heavy_keys_include_all_frequent_keys_and_no_rare_keys(spark, shop):
    conn = connect(shop)
    heavy_hitters = reports.approx_heavy_keys(spark, shop).collect()
    for column in ("client_id", "product_id", "store_id"):
        counts = Counter(
            key for [key] in conn.sql(f"SELECT {column} FROM shop_orders").fetchall()
        )
        total_rows = sum(counts.values())
        estimates = {
            key: estimate for name, key, estimate in heavy_hitters if name == column
        }
        expected_keys = {
            key for key, row_count in counts.items() if row_count >= 0.01 * total_rows
        }
        assert expected_keys - {None} <= set(estimates)
        for key, estimate in estimates.items():
            assert key is not None and counts[key] >= 0.005 * total_rows
            assert abs(estimate - counts[key]) <= 0.002 * total_rows + 1


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    [heavy_hitter] = estimate_heavy_hitters(
        spark.range(500_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert (heavy_hitter.key_value, heavy_hitter.row_estimate) == (
        -1,
        pytest.approx(5000, abs=500),
    )


def test_client_sample_keeps_all_client_lines_and_referenced_dimension_rows(
    spark, shop, tmp_path
):
    lines = [
        line for line in run_reference_sql("gold_orders", shop) if line[2] is not None
    ]
    sampled_lines = collect_sorted_rows(
        plans.sample_star_by_client(spark, shop, str(tmp_path))
    )
    sampled_clients = {line[2] for line in sampled_lines}
    client_count = len({line[2] for line in lines})
    assert sampled_lines == sort_rows(
        line for line in lines if line[2] in sampled_clients
    )
    assert abs(len(sampled_clients) - 0.1 * client_count) <= 1 + 1.2 * math.sqrt(
        client_count
    )
    for key_index, table in enumerate((PRODUCTS, CLIENTS, STORES), 1):
        foreign_keys = {line[key_index] for line in sampled_lines} - {None}
        expected = sort_rows(
            row
            for row in run_reference_sql(f"gold_{table.name}", shop)
            if row[0] in foreign_keys
        )
        assert (
            collect_sorted_rows(FileWarehouse(spark, str(tmp_path)).read(table))
            == expected
        )
