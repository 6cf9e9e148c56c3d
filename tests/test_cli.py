"""Test the CLI and the exit codes that report run status to a scheduler."""

import json

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import (
    march,
    build_valid_tables,
    write_dump,
    write_partitioned_sources,
)
from tillhouse.cli import EXIT_KEYS_VIOLATED, EXIT_TABLES_FAILED, main
from tillhouse.jobs import JOBS
from tillhouse.schema import ORDERS
from tillhouse.sources.layers import FileWarehouse, Lake

SOURCE = "--source-dir {0}"
LAKE = "--lake-dir {0}/lake"
WAREHOUSE = "--warehouse-dir {0}/star"


@pytest.fixture
def run(spark, tmp_path):
    write_partitioned_sources(tmp_path, build_valid_tables(1, 2))
    return lambda *args: main(" ".join(args).format(tmp_path).split())


def test_stages_run_individually(run):
    assert run("land --run-date 2024-03-01", SOURCE, LAKE) == 0
    assert run("load --run-date 2024-03-01", LAKE, WAREHOUSE) == EXIT_TABLES_FAILED
    assert run("clean --run-date 2024-03-01", LAKE) == 0
    assert run("load --run-date 2024-03-01", LAKE, WAREHOUSE) == 0
    assert run("audit", WAREHOUSE) == 0


def test_key_violation_returns_dedicated_exit_code(run, tmp_path, capsys):
    write_dump(tmp_path, "shop_aisles", march(3), {"aisle_id": [2], "aisle": ["tea"]})
    assert run("daily", SOURCE, LAKE, WAREHOUSE) == EXIT_KEYS_VIOLATED
    assert "key_violations" in capsys.readouterr().out


def test_missing_feed_prints_report_and_fails(run, tmp_path, capsys):
    source_tables = build_valid_tables(3)
    del source_tables["oos_responses"]
    write_partitioned_sources(tmp_path, source_tables)
    for command in ("daily --run-date", "catch-up --run-dates"):
        assert run(command, "2024-03-03", SOURCE, LAKE, WAREHOUSE) == EXIT_TABLES_FAILED
        assert "key_violations" in capsys.readouterr().out


def test_landing_can_be_skipped(spark, run, tmp_path):
    assert run("snapshot", SOURCE, LAKE) == 0
    assert run("refresh --run-date 2024-03-01", SOURCE, WAREHOUSE) == 0
    assert Lake(spark, f"{tmp_path}/lake").silver(ORDERS).dates() == [march(2)]
    assert FileWarehouse(spark, f"{tmp_path}/star").read(ORDERS).count() == 1


def test_rollback_restores_previous_snapshot(spark, run, tmp_path):
    assert run("rollback --tables orders", LAKE, WAREHOUSE) == EXIT_TABLES_FAILED
    assert run("run backfill_run_dates", SOURCE, LAKE) == 0
    assert run("rollback --tables orders", LAKE, WAREHOUSE) == 0
    assert FileWarehouse(spark, f"{tmp_path}/star").stored(ORDERS).load_date() == march(
        1
    )


def test_unused_lists_only_superseded_folders(run, tmp_path, capsys):
    for day in (1, 2, 2):
        run(f"land --tables aisles --run-date 2024-03-0{day}", SOURCE, LAKE)
    assert run("unused", LAKE, WAREHOUSE) == 0
    [folder] = capsys.readouterr().out.split()
    assert folder.startswith(
        f"{tmp_path}/lake/_versions/bronze/aisles/write_id=000002-"
    )


def test_runs_job_by_name_with_job_specific_parameters(spark, run, tmp_path):
    assert (
        run("run oos_for_date --asked-date 2024-03-02 --output-dir {0}/out", SOURCE)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, march(2), march(2), False)
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
