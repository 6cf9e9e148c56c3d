"""Task size stays bounded as order lines grow, regardless of the session's partition count."""

import re

import pytest
from pyspark.sql import SparkSession

from tests.tables import march, build_valid_tables, write_sources
from tillhouse.history.surrogate_keys import add_surrogate_keys
from tillhouse.jobs import JOBS
from tillhouse.models.forecast import backtest_forecast
from tillhouse.models.segments import build_client_profiles
from tillhouse.operators import skew
from tillhouse.reports.estimates import sketch_weekly_reach
from tillhouse.schema import CLIENTS, PRODUCTS, STORES
from tillhouse.star import StarSchema

LINES, LINES_PER_TASK = 20_000, 400
MIN_TASKS = 0.6 * LINES / LINES_PER_TASK

FULL_SCAN_JOBS = [
    "product_recommendations",
    "order_conflicts",
    "department_aisle_rollup",
    "publish_valid_star",
    "orders_quarantine",
    "returns_to_purchases",
    "load_reconciliation",
    "oos_lost_units",
    "store_type_area_cube",
    "order_headers",
    "demand_forecast",
    "star_surrogate_keys",
    "client_segments",
    "top_products_per_area",
    "approx_client_reach",
]


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    tables = build_valid_tables(1)
    tables["shop_orders"] = [
        (n // 4, n % 997, n // 4 % 499, 1, "1", "2024-01-02", march(1))
        for n in range(LINES)
    ]
    return write_sources(tmp_path_factory.mktemp("busy"), tables)


def measure_max_tasks_per_stage(spark: SparkSession, job: str, source_dir: str) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job)
    try:
        JOBS[job](spark, source_dir).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job))
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("job", FULL_SCAN_JOBS)
def test_full_scan_job_bounds_task_size(spark, busy_shop, monkeypatch, job):
    for limit_name in ("USUAL_ROWS_PER_TASK", "MOST_ROWS_PER_TASK"):
        monkeypatch.setattr(skew, limit_name, LINES_PER_TASK, raising=False)
    # Allow a margin because the order line count is estimated from a sample.
    assert (
        measure_max_tasks_per_stage(spark, job, busy_shop)
        >= 0.6 * LINES / LINES_PER_TASK
    )


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    for limit_name in ("USUAL_ROWS_PER_TASK", "MOST_ROWS_PER_TASK"):
        monkeypatch.setattr(skew, limit_name, LINES_PER_TASK)


@pytest.fixture(scope="module")
def one_product_shop(tmp_path_factory) -> str:
    tables = build_valid_tables(1)
    tables["shop_orders"] = [
        (n, 1, n % 4999, 1, "1", "2024-01-02", march(1)) for n in range(LINES)
    ]
    return write_sources(tmp_path_factory.mktemp("one_product"), tables)


def test_returns_matching_bounds_task_size_for_hot_key(
    spark, one_product_shop, small_tasks
):
    matched = JOBS["returns_to_purchases"](spark, one_product_shop)
    assert matched.rdd.getNumPartitions() >= MIN_TASKS


def test_lost_units_estimation_bounds_task_size(spark, busy_shop, small_tasks):
    assert JOBS["oos_lost_units"](spark, busy_shop).rdd.getNumPartitions() >= MIN_TASKS


@pytest.fixture
def tasks_by(capsys):
    """Return a helper that finds a plan's largest explicit shuffle partition count for a column.

    The helper returns 0 if no count is fixed, in which case Spark may coalesce the partitions.
    """

    def get_max_shuffle_partitions(df, column: str) -> int:
        df.explain()
        shuffle_pattern = rf"hashpartitioning\({column}#.*, (\d+)\), REPARTITION_BY_NUM"
        return max(
            map(int, re.findall(shuffle_pattern, capsys.readouterr().out)), default=0
        )

    return get_max_shuffle_partitions


def test_cube_bounds_task_size_for_order_and_client_counts(
    spark, one_product_shop, small_tasks, tasks_by
):
    cube = JOBS["store_type_area_cube"](spark, one_product_shop)
    assert min(tasks_by(cube, "order_id"), tasks_by(cube, "client_id")) >= 8 * MIN_TASKS


def test_forecast_to_sales_join_bounds_task_size(spark_without_broadcasts, small_tasks):
    sales = spark_without_broadcasts.range(LINES).selectExpr(
        "id div 2 AS product_id",
        "if(id % 2 = 0, date'2024-01-02', date'2024-02-28') AS order_date",
        "1L AS line_count",
        "3L AS units",
    )
    backtest = backtest_forecast(sales, march(1))
    assert backtest.rdd.getNumPartitions() >= MIN_TASKS
    totals = backtest.selectExpr("count(*)", "sum(actual_units)").first()
    assert tuple(totals) == (14 * LINES // 2, 3 * LINES // 2)


def test_surrogate_key_join_bounds_task_size(
    spark_without_broadcasts, busy_shop, small_tasks
):
    order_lines = StarSchema(spark_without_broadcasts, busy_shop).lines()
    key_map = spark_without_broadcasts.range(1000).selectExpr(
        "id", "int(id + 1) AS key"
    )
    keyed_lines = add_surrogate_keys(
        order_lines, dict.fromkeys((CLIENTS, PRODUCTS, STORES), key_map)
    )
    assert keyed_lines.rdd.getNumPartitions() >= MIN_TASKS
    assert keyed_lines.filter("product_key = product_id + 1").count() == LINES


def test_client_profile_join_and_aggregation_bound_task_size(
    spark_without_broadcasts, busy_shop, small_tasks, tasks_by
):
    star = StarSchema(spark_without_broadcasts, busy_shop)
    products = spark_without_broadcasts.range(997).selectExpr(
        "id AS product_id", "id % 5 AS department_id"
    )
    profiles = build_client_profiles(star.lines(), products)
    assert (
        min(tasks_by(profiles, "product_id"), tasks_by(profiles, "client_id"))
        >= MIN_TASKS
    )


@pytest.mark.parametrize("job", ["top_products_per_area", "demand_forecast"])
def test_order_line_cleaning_bounds_task_size_for_hot_key(
    spark, one_product_shop, small_tasks, tasks_by, monkeypatch, job
):
    original_lines_per = StarSchema.lines_per
    task_counts = []

    def spy_on_lines_per(*args):
        df = original_lines_per(*args)
        task_counts.append(tasks_by(df, "order_id"))
        assert df.groupBy().sum("units").first()[0] == LINES
        return df

    monkeypatch.setattr(StarSchema, "lines_per", spy_on_lines_per)
    JOBS[job](spark, one_product_shop)
    assert min(task_counts) >= MIN_TASKS


def test_weekly_reach_sketch_bounds_task_size_with_broadcasts_disabled(
    spark_without_broadcasts, busy_shop, small_tasks, tasks_by
):
    star = StarSchema(spark_without_broadcasts, busy_shop)
    weekly_sketches = sketch_weekly_reach(star.lines(), star.dimension(PRODUCTS))
    assert tasks_by(weekly_sketches, "product_id") >= MIN_TASKS
