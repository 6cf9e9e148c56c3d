"""Check query plans on small tables for the optimisations that keep jobs efficient at scale."""

import re

import pytest

from tests.tables import march, build_valid_tables, write_sources
from tillhouse import quality, reports
from tillhouse.jobs import JOBS
from tillhouse.operators import baskets
from tillhouse.operators.cleaning import cast_to_strings, clean_and_cluster
from tillhouse.reports.baskets import to_basket_items
from tillhouse.reports.sales import denormalise_lines
from tillhouse.schema import DIMENSIONS, ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.star import StarSchema


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_scan_pushes_down_load_date_filter_and_prunes_columns(
    spark, small_shop, plan_of
):
    plan = plan_of(reports.cohort_retention(spark, small_shop))
    assert re.search(r"PushedFilters: .*EqualTo\(load_date,", plan)
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert "client_id" in read_schema and "quantity" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        "order_conflicts",
        "orders_change_feed",
        "product_reorder_rate",
        "returns_to_purchases",
    ],
)
def test_per_key_jobs_use_one_scan_and_one_shuffle(spark, small_shop, plan_of, job):
    plan = plan_of(JOBS[job](spark, small_shop))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)


def test_key_audit_uses_one_scan_per_table_and_no_joins(spark, small_shop, plan_of):
    plan = plan_of(quality.key_audit(spark, small_shop))
    assert count_operators(plan, "Scan") == 9
    assert "Join" not in plan and "Python" not in plan


def test_filter_on_typed_column_does_not_repeat_cast(spark, small_shop, plan_of):
    plan = plan_of(reports.store_daily_trend(spark, small_shop))
    assert len(re.findall(r"try_cast\(.{0,120}? as date\)", plan)) == 1


def test_large_dimension_joins_use_one_skew_probe_and_one_fact_scan(
    spark_without_broadcasts, tmp_path, plan_of, monkeypatch
):
    spark = spark_without_broadcasts
    tables = build_valid_tables(1)
    probe_plans = []
    tables["shop_orders"] = [
        (n, 1, 1, 1, "1", "2024-02-01", march(1)) for n in range(20_000)
    ]
    star = StarSchema(spark, write_sources(tmp_path, tables))
    lines_df = star.lines()
    dimensions = {table: star.dimension(table) for table in DIMENSIONS}
    original_take = type(lines_df).take

    def spy_take(df, count):
        probe_plans.append(plan_of(df))
        return original_take(df, count)

    monkeypatch.setattr(type(lines_df), "take", spy_take)
    plan = plan_of(
        denormalise_lines(lines_df, dimensions, star.lines(keep_copies=True))
    )
    assert len(re.findall(r"ReadSchema: .*order_date", plan)) == 1 and "_salt" in plan
    assert re.findall(r"ReadSchema: (.*client_id.*)", "".join(probe_plans)) == [
        "struct<product_id:bigint,client_id:bigint,store_id:bigint,load_date:date>"
    ]


def test_itemsets_are_extended_by_array_intersection_without_exploding_pairs(
    spark_without_broadcasts, small_shop, plan_of, monkeypatch
):
    items_df = to_basket_items(
        StarSchema(spark_without_broadcasts, small_shop).lines(keep_copies=True)
    )
    order_baskets = baskets.Baskets.gather(items_df)
    materialized_plans = []
    pairs = baskets.ItemPairs(materialize(order_baskets.pairs(5).frequent), None)

    def spy_materialize(df):
        materialized_plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(baskets, "materialize", spy_materialize)
    conditional_baskets_df = order_baskets.followers(pairs, "leader").packed
    assert "array_intersect" in materialized_plans[
        -1
    ] and "explode(partners" not in "".join(materialized_plans)
    assert conditional_baskets_df.selectExpr("min(size(items))").first()[0] == 2


def test_lines_with_string_ids_are_cleaned_in_one_shuffle(spark, small_shop, plan_of):
    landed_df = materialize(
        cast_to_strings(StarSchema(spark, small_shop).dumps.dump(ORDERS).rows, ORDERS)
    )
    assert (
        count_operators(plan_of(clean_and_cluster(landed_df, ORDERS)), "Exchange") == 1
    )
