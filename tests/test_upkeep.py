"""Compaction, client erasure and surrogate key assignment modify only the intended data."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.measuring import measure_bytes_read
from tests.tables import (
    append_source_file,
    march,
    create_file_backed_df,
    build_valid_tables,
    write_sources,
)
from tillhouse.history.surrogate_keys import SurrogateKeyMap
from tillhouse.plans.daily import DailyLoad
from tillhouse.plans.erasure import find_closed_accounts, erase_clients
from tillhouse.plans.silver import is_snapshot_current
from tillhouse.plans.upkeep import clean_up, compact
from tillhouse.schema import AISLES, CLIENTS, ORDERS
from tillhouse.sources import tables
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.layers import FileWarehouse, Lake

ERASED_CLIENT_ID = 987654321


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@pytest.mark.parametrize("pieces", [1, 40])
def test_compaction_preserves_rows_and_is_idempotent(spark, tmp_path, pieces):
    snapshots = tables.DatedTable.named(spark, str(tmp_path), "things")
    df = spark.range(30_000, numPartitions=pieces).selectExpr(
        "md5(string(id % 29000)) AS text"
    )
    snapshots.replace_date(march(1), df, "its-landing")
    [(_, files_before, files_after, total_bytes)] = compact(
        snapshots, 200_000
    ).collect()
    files = list_data_files(tmp_path)
    assert (files_before, files_after, total_bytes) == (
        pieces,
        len(files),
        sum(f.stat().st_size for f in files),
    )
    assert total_bytes / 400_000 <= files_after <= 1 + total_bytes / 100_000
    assert collect_sorted_rows(snapshots.read_date(march(1))) == collect_sorted_rows(df)
    compact(snapshots, 200_000)
    assert (
        list_data_files(tmp_path) == files
        and snapshots.label(march(1)) == "its-landing"
    )


def test_small_files_are_compacted_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    snapshots = tables.DatedTable.named(spark, str(tmp_path), "things")
    snapshots.replace_date(march(1), spark.range(1000, numPartitions=10))
    original_replace_date = snapshots.replace_date

    def explain_and_replace_date(load_date, df, label):
        df.explain()
        original_replace_date(load_date, df, label)

    monkeypatch.setattr(snapshots, "replace_date", explain_and_replace_date)
    assert compact(snapshots).first()[1:3] == (10, 1)
    assert "Exchange" not in capsys.readouterr().out


def test_cleanup_retains_requested_number_of_old_versions(spark, tmp_path):
    warehouse = FileWarehouse(spark, str(tmp_path))
    for day in (1, 2, 3):
        warehouse.replace(AISLES, spark.range(day, numPartitions=1), march(day))
    for versions_to_keep in (1, 0, 0):
        assert clean_up(warehouse, versions_to_keep) == []
        assert (
            len(list_data_files(tmp_path)) == 1 + versions_to_keep
            and warehouse.read(AISLES).count() == 3
        )


@pytest.fixture
def loaded(spark, tmp_path) -> tuple[Lake, FileWarehouse, DumpFolder]:
    """Load two days of data with a synthetic client, Zoe, who is absent from the second dump."""
    source_tables = build_valid_tables(1, 2)
    source_tables["shop_clients"] += [(ERASED_CLIENT_ID, "Zoe", 1, march(1))] * 2
    source_tables["shop_orders"] += [
        (9, 1, client_id, 1, "1", None, march(2))
        for client_id in (ERASED_CLIENT_ID, None)
    ]
    source = DumpFolder(spark, write_sources(tmp_path / "source", source_tables))
    lake = Lake(spark, f"{tmp_path}/own/lake")
    warehouse = FileWarehouse(spark, f"{tmp_path}/own")
    for day in (1, 2):
        for table in (CLIENTS, ORDERS):
            DailyLoad(source, lake, warehouse, march(day)).load_table(table)
    return lake, warehouse, source


def test_erasure_removes_client_from_all_files_and_preserves_sales(
    spark, tmp_path, loaded
):
    lake, warehouse, source = loaded
    erasure = erase_clients(lake, warehouse, find_closed_accounts(source))
    assert collect_sorted_rows(erasure.report.filter("erased_rows > 0")) == [
        ("bronze", "clients", march(1), 2, 1, 0, 1),
        ("bronze", "orders", march(2), 1, 4, 2, 1),
        ("gold", "orders", march(2), 1, 4, 2, 1),
        ("silver", "clients", march(1), 1, 1, 0, 1),
        ("silver", "orders", march(2), 1, 4, 2, 1),
    ]
    assert erasure.left_behind == [] and is_snapshot_current(lake, ORDERS, march(2))
    files = list_data_files(tmp_path / "own")
    for file in files:
        content = (
            file.read_text() if file.suffix == ".csv" else pq.ParquetFile(file).read()
        )
        assert str(ERASED_CLIENT_ID) not in str(content) and "Zoe" not in str(content)
    erase_clients(lake, warehouse, find_closed_accounts(source))
    assert list_data_files(tmp_path / "own") == files


def test_erasure_fully_scans_snapshot_only_for_rewrite_and_report(spark):
    lake, client_ids = Lake(spark), spark.range(7, 8)
    order_lines = spark.range(300_000, numPartitions=2).selectExpr(
        "id AS order_id", "id % 1000 AS client_id", "'2024-02-01' AS order_date"
    )
    lake.bronze(ORDERS).replace_date(march(1), order_lines)
    bytes_read = measure_bytes_read(
        spark, lambda: erase_clients(lake, FileWarehouse(spark), client_ids)
    )
    assert bytes_read // sum(lake.bronze(ORDERS).file_sizes(march(1))) == 2


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_erasure_counts_handle_null_duplicate_and_malformed_ids(request, session):
    spark = request.getfixturevalue(session)
    lake = Lake(spark)
    # Synthetic IDs. Day 1: duplicate, padded, null and malformed. Day 2: all erased. Day 3: empty.
    for day, raw_ids in {1: ["7", "7", " 7", None, "x", "8"], 2: ["7"], 3: []}.items():
        clients = create_file_backed_df(
            spark, [(value,) for value in raw_ids], "id string"
        )
        lake.silver(CLIENTS).replace_date(march(day), clients)
    orders_with_match_in_last_partition = spark.range(8, numPartitions=8).selectExpr(
        "string(id) AS client_id"
    )
    lake.silver(ORDERS).replace_date(march(1), orders_with_match_in_last_partition)
    client_ids = create_file_backed_df(spark, [(7,), (7,), (None,)], "id bigint")
    assert collect_sorted_rows(
        erase_clients(lake, FileWarehouse(spark), client_ids).report
    ) == [
        ("silver", "clients", march(1), 3, 3, 1, 2),
        ("silver", "clients", march(2), 1, 0, 0, 0),
        ("silver", "clients", march(3), 0, 0, 0, 0),
        ("silver", "orders", march(1), 1, 8, 1, 7),
    ]


def test_erasure_of_compressed_lake_matches_uncompressed(spark, tmp_path, loaded):
    uncompressed_lake, baseline_warehouse, source = loaded
    compressed_lake = Lake(spark, f"{tmp_path}/packed", compress_csv=True)
    warehouse = FileWarehouse(spark)
    for day in (1, 2):
        for table in (CLIENTS, ORDERS):
            DailyLoad(source, compressed_lake, warehouse, march(day)).load_table(table)
    expected = erase_clients(
        uncompressed_lake, baseline_warehouse, find_closed_accounts(source)
    ).report
    actual = erase_clients(
        compressed_lake, warehouse, find_closed_accounts(source)
    ).report
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    files = list_data_files(tmp_path / "packed" / "bronze")
    content = "".join(gzip.decompress(file.read_bytes()).decode() for file in files)
    assert (
        "Ann" in content
        and str(ERASED_CLIENT_ID) not in content
        and "Zoe" not in content
    )


def test_erasure_reports_stale_directories_from_other_runs(loaded, monkeypatch):
    lake, warehouse, source = loaded
    monkeypatch.setattr(tables, "_own_versions", set())
    stale_paths = erase_clients(
        lake, warehouse, find_closed_accounts(source)
    ).left_behind
    # Old versions of the five rewritten snapshots, plus the two warehouse tables from day 1.
    assert len(stale_paths) == 7 and all(Path(path).exists() for path in stale_paths)


def test_surrogate_keys_are_stable_and_late_ids_get_next_keys(spark, tmp_path):
    def ingest_and_collect_keys(day, *client_ids):
        source_dir = append_source_file(
            tmp_path,
            "shop_clients",
            [(client_id, "Ann", 1, march(day)) for client_id in client_ids],
        )
        source = DumpFolder(spark, source_dir)
        key_map = SurrogateKeyMap(spark, str(tmp_path / "keys"), CLIENTS)
        key_map.extend(source.all_dumps(CLIENTS), source.deliveries(CLIENTS))
        return dict(key_map.read().collect())

    assert (
        ingest_and_collect_keys(1, 2**40, 7, 7, None)
        == ingest_and_collect_keys(3, 7)
        == {7: 1, 2**40: 2}
    )
    assert ingest_and_collect_keys(2, 5, 2**40, -1) == {7: 1, 2**40: 2, -1: 3, 5: 4}
