"""Models outperform simple baselines on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice
from statistics import fmean

import numpy as np
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.comparing import (
    assert_same_rows,
    connect,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.tables import (
    build_response_body,
    march,
    create_file_backed_df,
    write_sources,
)
from tillhouse import models
from tillhouse.models.forecast import forecast_units
from tillhouse.models.segments import build_client_profiles, segment_clients
from tillhouse.models.stock_out_risk import predict_risk


def latest_date(source_dir: str, table: str = "shop_orders"):
    return (
        connect(source_dir).sql(f"SELECT max(load_date) FROM {table}").fetchall()[0][0]
    )


def split_purchases_at_cutoff(source_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    cutoff = latest_date(source_dir) - timedelta(28)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for _, product, client, _, _, day in run_reference_sql("gold_orders", source_dir):
        if client is not None and day is not None:
            (train if day < cutoff else holdout)[client].add(product)
    return train, holdout


@pytest.mark.parametrize("job", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert getattr(models, job)(spark, empty_shop).collect() == []


def test_forecast_beats_constant_and_two_week_lag_baselines(spark, medium_shop):
    units_sold = {
        (product, day): units
        for product, day, units in run_reference_sql("daily_units", medium_shop)
    }
    start_date = latest_date(medium_shop) - timedelta(14)
    products = {product for product, day in units_sold if day and day < start_date}
    keys = sorted(
        (product, start_date + timedelta(n)) for product in products for n in range(14)
    )
    rows = sorted(models.demand_forecast(spark, medium_shop).collect())
    assert [row[:3] for row in rows] == [(*key, units_sold.get(key, 0)) for key in keys]

    actual, forecast = np.array([row[2:] for row in rows]).T
    lag_baseline = np.array(
        [units_sold.get((product, day - timedelta(14)), 0) for product, day in keys]
    )
    rmse = np.sqrt(np.mean((forecast - actual) ** 2))
    assert forecast.min() >= 0
    assert rmse < actual.std()
    assert rmse <= 0.9 * np.sqrt(np.mean((lag_baseline - actual) ** 2))


def test_next_day_stock_out_risk_meets_auc_and_brier_thresholds(spark, medium_shop):
    target_date = latest_date(medium_shop, "oos_responses")
    out_of_stock = {
        row[0]
        for row in run_reference_sql("oos_history_merge", medium_shop)
        if row[1] == target_date
    }
    products = sorted(
        row[0] for row in run_reference_sql("unique_products", medium_shop)
    )
    rows = sorted(models.oos_risk_model(spark, medium_shop).collect())
    assert [row[:2] for row in rows] == [
        (product, product in out_of_stock) for product in products
    ]

    is_out = np.array([row.is_out for row in rows])
    risk = np.array([row.risk for row in rows])
    auc = (np.sign(np.subtract.outer(risk[is_out], risk[~is_out])).mean() + 1) / 2
    assert 0 <= risk.min() and risk.max() <= 1
    assert auc >= 0.82
    assert np.mean((risk - is_out) ** 2) <= 0.8 * is_out.var()


@pytest.mark.parametrize(
    "job, least_area, most_error",
    [("reorder_prediction", 0.75, 0.92), ("client_churn_model", 0.77, 0.8)],
)
def test_reorder_and_churn_meet_auc_and_brier_thresholds(
    spark, medium_shop, job, least_area, most_error
):
    end_date = latest_date(medium_shop)
    is_churn = job == "client_churn_model"
    train = defaultdict(set)
    holdout = defaultdict(set)
    for _, product, client, _, quantity, day in run_reference_sql(
        "gold_orders", medium_shop
    ):
        key = (client,) if is_churn else (client, product)
        if None not in (client, quantity, day) and quantity > 0 and day < end_date:
            (train if day < end_date - timedelta(28) else holdout)[key].add(day)
    rows = sorted(getattr(models, job)(spark, medium_shop).collect())
    assert [row[:-1] for row in rows] == sorted(
        (
            (*key, max(days), key not in holdout)
            if is_churn
            else (*key, len(days), key in holdout)
        )
        for key, days in train.items()
    )

    labels = np.array([row[-2] for row in rows])
    scores = np.array([row[-1] for row in rows])
    negative_scores = np.sort(scores[~labels])
    positive_ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    assert np.mean(positive_ranks) / len(negative_scores) >= least_area
    assert np.mean((scores - labels) ** 2) <= most_error * labels.var()


def test_forecast_uses_six_month_old_sales(spark):
    sunday = march(3)
    sales = [(1, sunday - timedelta(182), 1, 70)]
    sales += [(1, sunday - timedelta(1 + 7 * week), 1, 10) for week in range(26)]
    schema = "product_id bigint, order_date date, line_count bigint, units bigint"
    history_df = create_file_backed_df(spark, sales, schema)
    forecast = collect_sorted_rows(
        forecast_units(history_df, [sunday, march(4), march(9)])
    )
    sunday_units, monday_units, saturday_units = (row[-1] for row in forecast)
    assert 1 < sunday_units < 70 / 26 and (
        monday_units,
        saturday_units,
    ) == pytest.approx((0, 10))


@pytest.mark.parametrize(
    "sales, expected",
    [([], []), ([(1, march(1), 1, 10), (1, march(2), 1, 30)], [20, 10, 30])],
)
def test_short_history_forecast_falls_back_to_mean_for_unseen_weekdays(
    spark, sales, expected
):
    schema = "product_id bigint, order_date date, line_count bigint, units bigint"
    forecast_df = forecast_units(
        create_file_backed_df(spark, sales, schema), [march(7), march(8), march(9)]
    )
    assert [row[-1] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        expected
    )


def test_risk_model_uses_six_month_old_stock_outs(spark):
    days = [march(1) + timedelta(offset) for offset in range(200)]
    # Every historical stock-out lasted twelve days. Product 0 starts a new one on the last day.
    stock_outs = [(product, day) for product in range(3000) for day in days[5:17]]
    risk_df = predict_risk(
        create_file_backed_df(
            spark, [*stock_outs, (0, days[-1])], "product_id bigint, date date"
        ),
        spark.range(3000).toDF("product_id"),
        create_file_backed_df(spark, [(day,) for day in days], "date date"),
    )
    (_, out_of_stock_risk), (_, in_stock_risk) = collect_sorted_rows(
        risk_df.filter("product_id < 2")
    )
    assert out_of_stock_risk > 0.9 and in_stock_risk < 0.01


def test_segmentation_handles_high_department_cardinality(spark):
    products_df = spark.range(25_000).selectExpr(
        "id AS product_id", "-id AS department_id"
    )
    lines_df = spark.range(80).selectExpr(
        "id AS client_id", "id % 8 * 3500 AS product_id"
    )
    segments = segment_clients(build_client_profiles(lines_df, products_df)).collect()
    assert len({(row.client_id % 8, row.segment) for row in segments}) == 8
    assert {row.segment for row in segments} == set(range(8))


def test_recommendations_beat_popularity_baseline(spark, medium_shop):
    train, holdout = split_purchases_at_cutoff(medium_shop)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[client]
        for client, purchased in train.items()
        for product in islice(
            (product for product in best_sellers if product not in purchased), 10
        )
    )
    hits = models.product_recommendations(spark, medium_shop).filter("is_hit").count()
    assert hits > baseline_hits


def test_recommends_up_to_ten_unpurchased_products_per_client(spark, awkward_shop):
    train, holdout = split_purchases_at_cutoff(awkward_shop)
    sold_products = set().union(*train.values())
    recommendations = defaultdict(dict)
    for row in models.product_recommendations(spark, awkward_shop).collect():
        assert row.is_hit == (row.product_id in holdout[row.client_id])
        recommendations[row.client_id][row.product_id] = row.place
    for client, purchased in train.items():
        ranks = recommendations.pop(client, {})
        eligible = sold_products - purchased
        assert set(ranks) <= eligible
        assert sorted(ranks.values()) == list(range(1, min(10, len(eligible)) + 1))
    assert not recommendations


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop", "awkward_shop"])
def test_segments_are_compact_and_converged(spark, request, shop):
    source_dir = request.getfixturevalue(shop)
    department_by_product = {
        row[0]: row[-1] for row in run_reference_sql("unique_products", source_dir)
    }
    line_counts = defaultdict(Counter)
    for _, product, client, *_ in run_reference_sql("gold_orders", source_dir):
        if client is not None and department_by_product.get(product) is not None:
            line_counts[client][department_by_product[product]] += 1
    rows = sorted(models.client_segments(spark, source_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        (key, counts.total()) for key, counts in line_counts.items()
    )

    departments = set(department_by_product.values())
    segments = np.array([row.segment for row in rows])
    shares = np.array(
        [
            [line_counts[key][dept] / count for dept in departments]
            for key, count, _ in rows
        ]
    )
    centroids = {
        segment: shares[segments == segment].mean(axis=0) for segment in set(segments)
    }
    assigned_sq_dist = (
        (shares - [centroids[segment] for segment in segments]) ** 2
    ).sum(axis=1)
    nearest_sq_dist = np.min(
        [((shares - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert set(centroids) <= set(range(8))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert assigned_sq_dist.sum() <= 0.7 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_department_model_meets_holdout_accuracy_threshold(spark, medium_shop):
    predictions_df = models.product_department_model(spark, medium_shop)
    holdout = predictions_df.filter("held_out AND department_id IS NOT NULL").collect()
    assert (
        fmean(row.predicted_department_id == row.department_id for row in holdout)
        >= 0.55
    )


def test_identical_names_get_same_department_from_training_labels(spark, awkward_shop):
    names = {
        key: name.lower()
        for key, name, *_ in run_reference_sql("unique_products", awkward_shop)
    }
    rows = models.product_department_model(spark, awkward_shop).collect()
    predicted = {(names[row.product_id], row.predicted_department_id) for row in rows}
    assert len(rows) == len(names) and len(predicted) == len(set(names.values()))
    assert set(dict(predicted).values()) <= {
        row.department_id for row in rows if not row.held_out
    }


def test_true_demand_equals_sales_plus_lost_units_minus_substitutions(
    spark, medium_shop
):
    rows = models.oos_true_demand(spark, medium_shop).dropna().collect()
    num_days = rows[0].days_in_stock + rows[0].days_out
    daily_sales, daily_demand, lost_units, substitute_units = np.array(
        [row[3:] for row in rows]
    ).sum(axis=0)
    assert daily_demand * num_days == pytest.approx(
        daily_sales * num_days + lost_units - substitute_units, rel=0.01
    )
    assert 0 < substitute_units < lost_units < 0.1 * daily_sales * num_days


def test_oversized_orders_are_flagged_and_overall_flag_rate_is_low(spark, medium_shop):
    rows = models.order_anomaly_scores(spark, medium_shop).collect()
    assert {row.is_flagged for row in rows if row.line_count > 80} == {True}
    assert fmean(row.is_flagged for row in rows) < 0.03


@pytest.fixture(scope="module")
def shop_with_other_outcomes(awkward_shop, tmp_path_factory) -> str:
    """Write edge-case data with altered recent orders, last-day stock-outs and held-out departments."""
    tables = generate_edge_case_tables()
    run_date = latest_date(awkward_shop)
    target_date = latest_date(awkward_shop, "oos_responses")
    tables["shop_orders"] += [
        (1000 + days, product, days, 1, "40", str(run_date - timedelta(days)), run_date)
        for days in range(-2, 15)
        for product in (9, 10, 777)
    ]
    late_stock_outs = [
        (product, target_date - timedelta(days))
        for product in range(20)
        for days in (0, 1)
    ]
    tables["oos_responses"].append(
        (-1, target_date, build_response_body(*late_stock_outs))
    )
    tables["shop_products"] = [
        (key, name, aisle, 99 if key is not None and key % 5 == 0 else department, day)
        for key, name, aisle, department, day in tables["shop_products"]
    ]
    return write_sources(tmp_path_factory.mktemp("other_outcomes"), tables)


@pytest.mark.parametrize(
    "job, outcome",
    [
        ("demand_forecast", "actual_units"),
        ("oos_risk_model", "is_out"),
        ("product_recommendations", "is_hit"),
        ("product_department_model", "department_id"),
        ("reorder_prediction", "is_reordered"),
        ("client_churn_model", "is_lapsed"),
    ],
)
def test_labels_do_not_leak_into_predictions(
    spark, awkward_shop, shop_with_other_outcomes, job, outcome
):
    original, changed = (
        getattr(models, job)(spark, source_dir).drop(outcome).collect()
        for source_dir in (awkward_shop, shop_with_other_outcomes)
    )
    assert original and all(math.isfinite(row[-1]) for row in original)
    assert_same_rows(changed, original)
