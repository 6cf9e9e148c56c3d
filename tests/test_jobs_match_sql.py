"""Every job with a reference SQL query returns the same rows as that query."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillhouse import plans
from tillhouse.jobs import JOBS
from tillhouse.plain_sql import sql_files, build_query

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]
WAREHOUSE_READERS = [
    name
    for name in JOBS_WITH_SQL
    if name not in plans.__all__
    and "warehouse_dir" in inspect.signature(JOBS[name]).parameters
]
# Fixtures passed to the job as arguments in each setting.
SETTINGS = {
    "small": ("spark", "small_shop"),
    "awkward": ("spark_without_broadcasts", "awkward_shop"),
    "empty": ("spark", "empty_shop"),
    "loaded": ("spark", "awkward_shop", "awkward_warehouse"),
}
CASES = [
    (job, setting)
    for setting in SETTINGS
    for job in (WAREHOUSE_READERS if setting == "loaded" else JOBS_WITH_SQL)
]


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_shop, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    plans.daily_warehouse_load(spark, awkward_shop, warehouse_dir=warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def comparisons(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(job, spark, source_dir, *extra_dirs):
        assert_matches_sql(
            JOBS[job](spark, source_dir, *extra_dirs), build_query(job), source_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["setting"]): pool.submit(
            compare,
            case["job"],
            *map(request.getfixturevalue, SETTINGS[case["setting"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job, setting", CASES)
def test_job_matches_reference_sql(comparisons, job, setting):
    comparisons[job, setting].result()
